SELECT * FROM queue(fact_orders) WHERE category IN ('Garden', 'Pet Care', 'Bath, Bed and Linen')
