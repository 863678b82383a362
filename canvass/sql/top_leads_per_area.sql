-- uses: leads
SELECT area, CAST(area_rank AS INTEGER) AS area_rank, rank, name, phone, priority_tier FROM (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY rank) AS area_rank FROM calls)
WHERE area_rank <= 5
