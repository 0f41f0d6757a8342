"""DuckDB CTEs that validate JSON against the record schema, used by the queries' `_SQL` statements."""


def _strict_json_sql(text: str) -> str:
    """Build SQL that parses `text` as strict JSON, yielding null for invalid input even if DuckDB accepts it."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text}::JSON END"
    )


# Extracts and validates the fields of each record's `doc`. Requires a `docs` table keyed by `doc_id`.
_CHECKED_CTE = """
top_fields AS (
    SELECT doc_id, e.key AS field, e.value::VARCHAR AS value, e.type AS kind
    FROM (SELECT * FROM docs WHERE json_type(doc) = 'OBJECT') d, json_each(d.doc) e
    QUALIFY row_number() OVER (PARTITION BY doc_id, e.key ORDER BY e.id DESC) = 1
), fields AS (
    SELECT * FROM top_fields WHERE field NOT LIKE '%.%'
    UNION ALL
    SELECT doc_id, 'rating.' || e.key, e.value::VARCHAR, e.type
    FROM (SELECT * FROM top_fields WHERE field = 'rating' AND kind = 'OBJECT') r, json_each(r.value) e
    QUALIFY row_number() OVER (PARTITION BY doc_id, e.key ORDER BY e.id DESC) = 1
), rules(place, field, wanted, required) AS (
    VALUES (1, 'id', 'integer', true), (2, 'title', 'VARCHAR', true), (3, 'price', 'number', true),
           (4, 'description', 'VARCHAR', false), (5, 'image', 'VARCHAR', false), (6, 'category', 'VARCHAR', false),
           (7, 'rating', 'OBJECT', false), (8, 'rating.rate', 'number', false), (9, 'rating.count', 'integer', false)
), problems AS (
    SELECT doc_id, place, field, CASE
        WHEN kind IS NULL THEN if(required, 'missing', NULL)
        WHEN kind = 'NULL' THEN 'is_null'
        WHEN kind = wanted THEN NULL
        WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR wanted NOT IN ('integer', 'number') THEN 'wrong_type'
        WHEN wanted = 'integer' AND value::DOUBLE <> floor(value::DOUBLE) THEN 'wrong_type' END AS problem
    FROM (SELECT doc_id, unnest(range(1, 10)) AS place FROM docs WHERE json_type(doc) = 'OBJECT')
    JOIN rules USING (place)
    LEFT JOIN fields USING (doc_id, field)
    WHERE problem IS NOT NULL
    UNION ALL
    SELECT doc_id, 0, 'record', if(doc IS NULL, 'unparseable', 'not_object')
    FROM docs WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
), valid AS (
    SELECT docs.*, date_trunc('second', fetched_at) AS loaded_at, f['title'] ->> '$' AS title,
           f['category'] ->> '$' AS category, f['description'] ->> '$' AS description, f['image'] ->> '$' AS image,
           try_cast(f['id'] AS BIGINT) AS id, try_cast(f['price'] AS DECIMAL(20, 2)) AS any_price,
           try_cast(f['rating.rate'] AS DECIMAL(20, 2)) AS any_rate, try_cast(any_price AS DECIMAL(10, 2)) AS price,
           try_cast(any_rate AS DECIMAL(5, 2)) AS rating_rate, try_cast(f['rating.count'] AS INTEGER) AS rating_count,
           id IS NOT NULL AND price IS NOT NULL AND (rating_rate IS NULL) = (f['rating.rate'] IS NULL)
               AND (rating_count IS NULL) = (f['rating.count'] IS NULL) AS fits, fits AND title <> '' AS loadable, f
    FROM docs
    JOIN (SELECT doc_id, map_from_entries(list((field, value))) AS f FROM fields GROUP BY doc_id) USING (doc_id)
    ANTI JOIN problems USING (doc_id)
)"""

CHECKED_LINES_CTE = f"""docs AS (
    SELECT *, record_id AS doc_id, {_strict_json_sql("payload")} AS doc FROM product_records
), {_CHECKED_CTE}"""

CHECKED_REPLIES_CTE = f"""replies AS (
    SELECT response_id, fetched_at, {_strict_json_sql("body")} AS parsed,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed' WHEN json_type(parsed) = 'ARRAY' THEN 'ok'
                ELSE 'unreadable' END AS outcome
    FROM api_responses
), docs AS (
    SELECT *, response_id || '/' || record_index AS doc_id
    FROM (
        SELECT response_id, fetched_at, unnest(json_extract(parsed, '$[*]')) AS doc,
               unnest(range(json_array_length(parsed)::BIGINT))::INTEGER AS record_index
        FROM replies WHERE outcome = 'ok'
    )
), {_CHECKED_CTE}"""
