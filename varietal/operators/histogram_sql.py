"""DuckDB SQL version of the histogram operator, shared by the plans' ``sql`` modules."""

# Append these CTEs to a WITH clause that defines ``vals`` with group columns, ``x`` and ``bins``.
HISTOGRAM = """
extents AS (
    SELECT {by}, min(x) AS low, max(x) AS high, count(*) AS total,
           CASE WHEN min(x) = max(x) THEN 1 ELSE max(bins) END::INT AS bins
    FROM vals GROUP BY {by}),
counts AS (
    SELECT {by}, count(*) AS filled,
           CASE WHEN x = high THEN extents.bins - 1
                ELSE least(floor((x - low) / (high - low) * extents.bins), extents.bins - 1)
           END::INT AS bin_no
    FROM vals JOIN extents USING ({by}) GROUP BY ALL),
histogram AS (
    SELECT {by}, bin_no, low + (high - low) * bin_no / bins AS bin_low,
           low + (high - low) * (bin_no + 1) / bins AS bin_high,
           coalesce(filled, 0) AS value_count,
           coalesce(filled, 0) / total / nullif((high - low) / bins, 0) AS density
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM extents)
    LEFT JOIN counts USING ({by}, bin_no))
"""
