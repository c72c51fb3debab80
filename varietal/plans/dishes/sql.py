"""DuckDB reference queries for the dish workload, run on views named after the input tables."""

LABELLED_DISHES = r"""
SELECT DISTINCT filename, benchmark_a AS split_name, nullif(dish_name, '') AS dish_name,
       nullif(ingredients, '') AS ingredients,
       CASE WHEN regexp_matches(ingredients, '(^|[^\pL\pN_])'
                || '(milk|egg|peas|peanut|soy|fish|mustard|wheat|almonds|cashews|oats|bread)'
                || '($|[^\pL\pN])')
            THEN 'contains_allergen' ELSE 'doesnot_contains_allergen' END AS allergen_label,
       (allergen_label <> 'contains_allergen')::INT AS label_code,
       coalesce(file_path LIKE '%.jpg' AND channels = 3 AND height > 0 AND width > 0
                AND octet_length(pixels) = 3::BIGINT * height * width, false) AS has_photo
FROM dishes LEFT JOIN dish_photos ON file_path = 'photos/' || filename
WHERE benchmark_a IN ('Train', 'Test')
"""

CLASS_BALANCE = f"""
SELECT split_name, allergen_label, count(*) AS dish_count,
       count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS split_share
FROM ({LABELLED_DISHES}) GROUP BY split_name, allergen_label
"""

TOKEN_COUNTS = rf"""
WITH words AS (
    SELECT filename, split_name,
           unnest(regexp_extract_all(lower(ingredients), '[\pL\pN_]{{2,}}')) AS token
    FROM ({LABELLED_DISHES})),
vocabulary AS (
    SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS token_index
    FROM words WHERE split_name = 'Train' GROUP BY token)
SELECT filename, split_name, token, token_index, count(*)::INT AS token_count
FROM words JOIN vocabulary USING (token) GROUP BY ALL
"""
