WITH shown AS (
    SELECT 'metrics' AS section, unnest(range(1, 7)) AS row_no,
           [unnest(['plain', 'money', 'money', 'plain', 'plain', 'plain'])] AS kinds,
           [unnest([orders::VARCHAR, gross_revenue::VARCHAR, gross_margin::VARCHAR,
                    low_stock_lines::VARCHAR, printf('%.2fd', average_fulfillment_days),
                    rejected_records::VARCHAR])] AS texts
    FROM headline
    UNION ALL
    SELECT 'stores', revenue_rank, ['text', 'plain', 'plain', 'money', 'money', 'plain'],
           [store_id, orders::VARCHAR, units::VARCHAR, revenue::VARCHAR, margin::VARCHAR,
            printf('%.2f days', average_fulfillment_days)]
    FROM ranked_stores
    UNION ALL
    SELECT 'reorder_queue', priority, ['text', 'text', 'text', 'plain', 'plain', 'plain', 'plain'],
           [store_id, product_id, category, inventory_on_hand::VARCHAR, reorder_level::VARCHAR,
            recent_units::VARCHAR, '<span class=''risk''>Reorder</span>']
    FROM queue(fact_orders)
),
formatted AS (
    SELECT section, row_no, list_transform(texts, lambda text, i: CASE kinds[i]
        WHEN 'money' THEN replace(replace(
            '$' || reverse(regexp_replace(reverse(text), '(\d{3})', '\1,', 'g')),
            '$,', '$'), '-,', '-')
        WHEN 'text' THEN text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace('"', '&quot;').replace(chr(39), '&#x27;')
        ELSE text END) AS parts
    FROM shown
)
SELECT section, row_no,
       if(section = 'metrics', parts[1],
          '<tr><td>' || array_to_string(parts, '</td><td>') || '</td></tr>') AS html
FROM formatted
