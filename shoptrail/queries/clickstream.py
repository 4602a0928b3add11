"""Queries on the visit and purchase logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail import jobs
from shoptrail.generators import clickstream as generator
from shoptrail.plans import attribution, browsing
from shoptrail.queries import inputs
from shoptrail.queries.shared_sql import CLICKS_CTE, build_sessionize_cte
from shoptrail.sinks.clickstream import export_clickstream
from shoptrail.sinks.tables import write_and_reload
from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.clickstream import parse_clickstream, parse_purchases
from shoptrail.sources.lines import read_lines
from shoptrail.sources.tables import read_repartitioned_table, read_table
from shoptrail.storage import new_scratch_path

_LOGS = ("visit_log", "purchase_log")
_SAME_PAIR = "v.client_id = p.client_id AND v.product_id = p.product_id"


def visits_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (purchase, prior visit) pairs per client and product."""
    return jobs.count_visits_before_purchase(
        spark, *(inputs.text_files(spark, data_dir, name) for name in _LOGS)
    )


VISITS_BEFORE_PURCHASE_SQL = f"""
    WITH {CLICKS_CTE}
    SELECT p.client_id, p.product_id, count(*) AS pair_count
    FROM purchases p JOIN visits v ON {_SAME_PAIR} AND v.happened_at < p.happened_at GROUP BY 1, 2
"""


def ingest_clickstream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Parse the visit and purchase logs into one typed table, write it and read it back."""
    clicks = parse_clickstream(
        *(read_repartitioned_table(spark, data_dir, name) for name in _LOGS), bad_lines
    )
    return write_and_reload(clicks, folder or new_scratch_path(spark, "clickstream"))


INGEST_CLICKSTREAM_SQL = f"WITH {CLICKS_CTE} SELECT * FROM clicks"


def write_clickstream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid visits and purchases as text logs and read the lines back."""
    folders = {
        kind: new_scratch_path(spark, f"{kind}-export")
        for kind in ("visit", "purchase")
    }
    purchases = parse_purchases(
        read_repartitioned_table(spark, data_dir, "purchase_log")
    )
    export_clickstream(
        inputs.visits(spark, data_dir), purchases, *folders.values(), mode="overwrite"
    )
    return DataFrame.union(
        *(
            read_lines(spark, folder).select(lit(kind).alias("kind"), "line")
            for kind, folder in folders.items()
        )
    )


WRITE_CLICKSTREAM_LOGS_SQL = f"""
    WITH {CLICKS_CTE}
    SELECT kind, concat_ws(' ', strftime(happened_at, '%d.%m.%Y %H:%M:%S'), client_id, product_id, process_id) AS line
    FROM clicks
"""


def purchase_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to all prior visits with the same client and product."""
    return attribution.join_purchases_to_prior_visits(
        inputs.read_clicks(spark, data_dir)
    )


PURCHASE_VISIT_PAIRS_SQL = f"""
    WITH {CLICKS_CTE}
    SELECT p.line_id AS purchase_line_id, v.line_id AS visit_line_id, p.client_id, p.product_id,
        p.happened_at AS purchased_at, v.happened_at AS visited_at
    FROM purchases p JOIN visits v ON {_SAME_PAIR} AND v.happened_at < p.happened_at
"""


def last_visit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the client's latest prior visit to the product (last-touch attribution)."""
    return attribution.attribute_to_last_visit(inputs.read_clicks(spark, data_dir))


LAST_VISIT_ATTRIBUTION_SQL = f"""
    WITH {CLICKS_CTE}
    SELECT p.line_id AS purchase_line_id, p.client_id, p.product_id, p.happened_at AS purchased_at,
        v.line_id AS visit_line_id, v.happened_at AS visited_at,
        date_diff('second', v.happened_at, p.happened_at) AS lag_seconds
    FROM purchases p LEFT JOIN visits v ON {_SAME_PAIR} AND v.happened_at < p.happened_at
    QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY v.happened_at DESC, v.line_id DESC) = 1
"""


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's visits and purchases, splitting on inactivity gaps longer than 30 minutes."""
    return browsing.sessions(inputs.read_clicks(spark, data_dir))


VISIT_SESSIONS_SQL = f"""
    WITH {CLICKS_CTE}, {build_sessionize_cte("clicks", "client_id", "happened_at", 1800)}
    SELECT client_id, min(happened_at) AS started_at, max(happened_at) AS ended_at,
        count(*) FILTER (kind = 'visit') AS visit_count, count(*) FILTER (kind = 'purchase') AS purchase_count,
        count(DISTINCT product_id) AS product_count
    FROM runs GROUP BY client_id, run_no
"""


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visitor-to-buyer conversion rate for each product."""
    return attribution.product_conversion(inputs.read_clicks(spark, data_dir))


PRODUCT_CONVERSION_SQL = f"""
    WITH {CLICKS_CTE},
    marked AS (
        SELECT *, EXISTS (FROM visits v WHERE {_SAME_PAIR} AND v.happened_at < p.happened_at) AS follows_visit
        FROM purchases p
        UNION ALL SELECT *, false FROM visits
    )
    SELECT product_id, count(*) FILTER (kind = 'visit') AS visit_count,
        count(*) FILTER (kind = 'purchase') AS purchase_count,
        count(DISTINCT client_id) FILTER (kind = 'visit') AS visitor_count,
        count(DISTINCT client_id) FILTER (follows_visit) AS converted_count,
        converted_count / nullif(visitor_count, 0) AS conversion_rate
    FROM marked GROUP BY product_id
"""


def unconverted_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise visits with no subsequent purchase, per client and product."""
    return attribution.summarise_unconverted_visits(inputs.read_clicks(spark, data_dir))


UNCONVERTED_INTEREST_SQL = f"""
    WITH {CLICKS_CTE}
    SELECT client_id, product_id, count(*) AS visit_count, min(happened_at) AS first_visit_at,
        max(happened_at) AS last_visit_at, bool_or(EXISTS (FROM purchases p WHERE {_SAME_PAIR})) AS ever_bought
    FROM visits v
    WHERE NOT EXISTS (FROM purchases p WHERE {_SAME_PAIR} AND p.happened_at > v.happened_at) GROUP BY 1, 2
"""


def products_viewed_together(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` co-viewed products for each product, ranked by the number of shared visitors."""
    return browsing.top_coviewed_products(inputs.visits(spark, data_dir), k)


PRODUCTS_VIEWED_TOGETHER_SQL = f"""
    WITH {CLICKS_CTE}, viewed AS (SELECT DISTINCT client_id, product_id FROM visits)
    SELECT a.product_id,
        (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS place,
        b.product_id AS other_product_id, count(*) AS shared_clients
    FROM viewed a JOIN viewed b ON a.client_id = b.client_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id QUALIFY place <= 5
"""


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate daily and overall distinct visitors per product from stored daily sketches."""
    sketches = browsing.daily_visitor_sketches(inputs.visits(spark, data_dir))
    return browsing.daily_and_overall_visitors(
        write_and_reload(sketches, folder or new_scratch_path(spark, "sketches"))
    )


def generate_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic visits and purchases for load testing, with one visit per row of the ``events`` table."""
    return generator.generate_clickstream(
        spark, read_table(spark, data_dir, "events").count()
    )
