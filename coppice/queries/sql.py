"""DuckDB SQL fragments shared by multiple queries."""

from coppice import landcover

MEASURES = ", ".join(landcover.NUMERIC_COLUMNS)
WILDERNESS = ", ".join(landcover.WILDERNESS_COLUMNS)
SOILS = ", ".join(landcover.SOIL_COLUMNS)
RAW_FEATURES = ", ".join(landcover.RAW_COLUMNS)
DECODED_NAMES = str(landcover.DECODED_FEATURES.names)

HAS_MEASURES = f"list_count([{MEASURES}]) = 10"

CODES = f"""
    coalesce(list_position([{WILDERNESS}], 1), 0) - 1 AS wilderness,
    coalesce(list_position([{SOILS}], 1), 0) - 1 AS soil"""

VALID_CELLS = f"""(
    SELECT *, {CODES} FROM cover_cells
    WHERE {HAS_MEASURES} AND cover_type BETWEEN 1 AND 7
      AND list_sort([{WILDERNESS}]) IS NOT DISTINCT FROM {[0] * 3 + [1]}
      AND list_sort([{SOILS}]) IS NOT DISTINCT FROM {[0] * 39 + [1]})"""

LATEST_READINGS = """(
    SELECT * FROM new_readings
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY measured_at DESC NULLS LAST, reading_id DESC) = 1)"""

EVALUABLE_ROWS = (
    "(SELECT * FROM scored_cells WHERE NOT isnan(cover_type) AND NOT isnan(prediction))"
)

COVER_NAME = f"""
    CASE WHEN cover_type BETWEEN 1 AND 7 THEN {list(landcover.COVER_NAMES.values())}[cover_type::INT]
         WHEN cover_type IS NOT NULL THEN '{landcover.FALLBACK_COVER_NAME}' END"""

CSV_LINES = """(
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(fields) <> 55 THEN 'wrong_width'
        WHEN list_bool_and([
            f IN ('', 'NA') OR (regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS INT) IS NOT NULL)
            FOR f IN fields]) THEN 'record'
        ELSE 'bad_value' END AS kind
    FROM (SELECT *, [trim(f, ' ') FOR f IN string_split(line, ',')] AS fields FROM cover_csv_lines))"""

_FIELDS = ", ".join(
    f"try_cast(fields[{n}] AS INT) AS {name}"
    for n, name in enumerate(landcover.RAW_COLUMNS, 1)
)

CSV_RECORDS = f"""(
    SELECT file_id, {_FIELDS}, try_cast(fields[55] AS INT)::DOUBLE AS cover_type
    FROM {CSV_LINES} WHERE kind = 'record')"""


def per_class_counts(relation: str, group_by: str) -> str:
    """Build a subquery of true, predicted and correct row counts and F1 per group and class.

    Includes every class that appears as either a label or a prediction.
    """
    return f"""(
    SELECT {group_by}, class_value, sum(t)::BIGINT AS true_rows, sum(p)::BIGINT AS predicted_rows,
           sum(c)::BIGINT AS correct_rows, 2 * sum(c) / (sum(t) + sum(p)) AS f1
    FROM (SELECT {group_by}, cover_type AS class_value, 1 AS t, 0 AS p, (cover_type = prediction)::INT AS c FROM {relation}
          UNION ALL SELECT {group_by}, prediction, 0, 1, 0 FROM {relation})
    GROUP BY ALL)"""


def node_visits_cte(relation: str) -> str:
    """Build a ``WITH`` clause whose ``visits`` CTE lists every node on each input row's decision paths.

    ``relation`` must have a unique ``id`` and the decoded features. Rows with a null numeric feature are skipped.
    """
    return f"""
WITH RECURSIVE inputs AS MATERIALIZED {relation},
walk AS (
    SELECT id, [{MEASURES}, wilderness, soil] AS x, model_id, tree_no, 0 AS node_no, 0 AS depth
    FROM (SELECT *, unnest((SELECT list(DISTINCT {{model_id: model_id, tree_no: tree_no}}) FROM tree_nodes),
                           recursive := true)
          FROM inputs WHERE {HAS_MEASURES})
    UNION ALL
    SELECT id, x, model_id, tree_no,
           if(if(slot < 10, x[slot + 1] <= threshold, list_contains(left_codes, x[slot + 1])), left_no, right_no),
           depth + 1
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) WHERE left_no >= 0),
visits AS (
    SELECT *, list_position(class_counts, list_max(class_counts)) AS node_class
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no))"""


def votes_cte(relation: str) -> str:
    """Extend ``node_visits_cte`` with soft-voting predictions.

    ``staged_votes`` holds the cumulative prediction after each tree, ``votes`` each model's final prediction,
    and ``newest_votes`` the latest model's final prediction.
    """
    class_probs = ", ".join(
        f"avg(class_counts[{c}] / list_sum(class_counts)) OVER so_far"
        for c in landcover.CLASSES
    )
    return f"""{node_visits_cte(relation)},
staged_votes AS (
    SELECT *, list_position([p >= list_max(probability) - 1e-9 FOR p IN probability], true) AS prediction
    FROM (SELECT id, model_id, tree_no + 1 AS num_trees, [{class_probs}] AS probability
          FROM visits WHERE left_no < 0 WINDOW so_far AS (PARTITION BY id, model_id ORDER BY tree_no))),
votes AS (SELECT * FROM staged_votes QUALIFY num_trees = max(num_trees) OVER (PARTITION BY model_id)),
newest_votes AS (SELECT * FROM votes WHERE model_id = (SELECT max(model_id) FROM tree_nodes))"""
