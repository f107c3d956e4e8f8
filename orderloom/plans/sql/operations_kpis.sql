SELECT * FROM kpis(fact_orders)
