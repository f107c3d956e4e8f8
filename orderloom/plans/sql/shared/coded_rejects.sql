SELECT *, unnest(codes) AS reason
FROM (
    SELECT *,
           list_distinct(list_filter(string_split(reasons, ','), lambda code: code <> '')) AS codes
    FROM quality_rejects
)
