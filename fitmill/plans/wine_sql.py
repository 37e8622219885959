"""DuckDB reference queries for the deterministic wine jobs."""

from fitmill.plans.common_sql import class_counts, number

LINE_FIELDS = """
SELECT line_no, (generate_subscripts(fields, 1) - 1)::INTEGER AS field_no, unnest(fields) AS field
FROM (SELECT line_no, string_split(line, ',') AS fields FROM wine_lines)"""

LINES_PARSED = f"""
SELECT line_no, status, CASE WHEN status = 'ok' THEN numbers[1]::INTEGER END AS label,
       CASE WHEN status = 'ok' THEN numbers[2:] END AS features
FROM (
    SELECT line_no, [{number("field")} FOR field IN string_split(line, ',')] AS numbers,
           CASE WHEN line IS NULL OR trim(line, ' ') = '' THEN 'blank'
                WHEN len(numbers) <> 14 THEN 'field_count'
                WHEN list_count(numbers) < 14 THEN 'bad_number'
                WHEN numbers[1] NOT IN (0, 1, 2, 3) THEN 'bad_label'
                ELSE 'ok' END AS status
    FROM wine_lines)"""

SPARSE_ELEMENTS = f"""
WITH tokenised AS (
    SELECT line_no, [token FOR token IN string_split(line, ' ') IF token <> ''] AS tokens FROM wine_sparse_lines),
parsed AS (
    SELECT line_no, {number("tokens[1]")} AS label,
           [try_cast(regexp_extract(entry, '^([0-9]+):', 1) AS BIGINT) FOR entry IN tokens[2:]] AS indices,
           [{number("substr(entry, strpos(entry, ':') + 1)")} FOR entry IN tokens[2:]] AS numbers
    FROM tokenised)
SELECT line_no, feature::INTEGER AS feature, label::INTEGER AS label,
       coalesce(numbers[list_position(indices, feature)], 0) AS value
FROM (SELECT *, unnest(range(1, 14)) AS feature FROM parsed
      WHERE label IN (0, 1, 2, 3) AND list_count(numbers) = len(numbers) AND list_count(indices) = len(indices)
        AND indices = [i FOR i IN range(1, 14) IF list_contains(indices, i)])"""

DECISION_STUMPS = f"""
WITH elements AS (
    SELECT generate_subscripts(features, 1)::INTEGER AS feature, unnest(features) AS value, label
    FROM ({LINES_PARSED}) WHERE status = 'ok'),
sides AS (
    SELECT DISTINCT feature, value,
           [{", ".join(f"count(*) FILTER (label = {label}) OVER up_to" for label in range(4))}] AS on_left,
           [{", ".join(f"count(*) FILTER (label = {label}) OVER whole" for label in range(4))}] AS overall
    FROM elements WINDOW up_to AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)),
splits AS (
    SELECT feature, (value + lead(value) OVER (PARTITION BY feature ORDER BY value)) / 2 AS threshold, on_left,
           [overall[i] - on_left[i] FOR i IN range(1, 5)] AS on_right
    FROM sides),
scored AS (
    SELECT feature, threshold, list_sum(on_left)::BIGINT AS n_left, list_sum(on_right)::BIGINT AS n_right,
           1 - (list_sum([n * n FOR n IN on_left]) / n_left + list_sum([n * n FOR n IN on_right]) / n_right)
               / (n_left + n_right) AS gini
    FROM splits WHERE threshold IS NOT NULL)
SELECT * FROM (SELECT * FROM scored QUALIFY gini <= min(gini) OVER (PARTITION BY feature) + 1e-12)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1"""

STANDARD_TREE_PREDICTIONS = f"""
SELECT label, CASE WHEN features[7] <= 1.9::DOUBLE THEN 3 WHEN features[13] > 950 THEN 1 ELSE 2 END AS prediction
FROM ({LINES_PARSED}) WHERE status = 'ok'"""

CONFUSION_MATRIX = f"""
WITH scored AS ({STANDARD_TREE_PREDICTIONS}),
classes AS (SELECT list(label) AS found FROM (SELECT label FROM scored UNION SELECT prediction FROM scored)),
cells AS (SELECT label, unnest(found) AS prediction FROM (SELECT unnest(found) AS label, found FROM classes))
SELECT label, prediction, count(scored.label) AS n_rows
FROM cells LEFT JOIN scored USING (label, prediction) GROUP BY ALL"""

CLASS_REPORT = f"""
SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall, 2 * n_correct / (n_true + n_predicted) AS f1
FROM ({class_counts(f"({STANDARD_TREE_PREDICTIONS})")})"""
