SELECT row_number() OVER (ORDER BY category) AS list_no, category,
       greatest(max(max(stock_gap)) OVER (), 1) AS max_stock_gap
FROM queue(fact_orders)
GROUP BY category
