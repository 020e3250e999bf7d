"""Ready-made jobs: each reads the tables it needs from a folder and runs one analysis.

Every job takes ``(spark, root)``, where ``root`` is a folder holding one ``<table>.parquet``
per table, and returns a DataFrame. Jobs whose purpose is to store something (a typed table,
a quarantine, a new version of the store, text part files) write it under a fresh folder or
catalog namespace inside the session's shared root and return the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import (
    assignment,
    basket,
    changes,
    erasure,
    feed,
    fleet,
    history,
    journeys,
    links,
    listens,
    matrix,
    records,
    sales,
    store,
)
from quarry.functions.text import keep_rows
from quarry.operators.ordering import with_position
from quarry.session import cut_lineage, run_folder, run_namespace
from quarry.sources import catalog, cells, logs, recovery
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import pipelines, tracing
from quarry.streaming.micro_batch import file_stream

DEFAULT_YEAR_SHOP = 2019
DEFAULT_YEAR_FLEET = 2020
DEFAULT_AS_OF_VERSION = 1751328000000
#: Log lines that one task adds up where most are sums of their own.
PLAYS_PER_TASK = 250_000


# --- wide-column store -------------------------------------------------------------------

def _current(spark: SparkSession, root: str) -> DataFrame:
    return cells.current_table(read_table(spark, root, "cell_versions"))


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every cell of the store."""
    return cells.latest_cells(read_table(spark, root, "cell_versions"))


def cells_as_of_version(
    spark: SparkSession, root: str, version: int = DEFAULT_AS_OF_VERSION
) -> DataFrame:
    """The store as it stood at ``version``."""
    return cells.latest_cells(read_table(spark, root, "cell_versions"), as_of=version)


def scan_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Owners' address and birth date, skipping owners that have neither."""
    return cells.scan_wide_table(
        _current(spark, root), "owners",
        [("info", "address"), ("info", "birth_date")], ["address", "birth_date"],
    )


def copy_table(
    spark: SparkSession, root: str, source: str = "students", destination: str | None = None
) -> DataFrame:
    """Replace a destination table with the newest cells of ``source``; return it read back."""
    if destination is None:
        namespace, _ = run_namespace(spark, "copy_table")
        destination = f"{namespace}.{source}_copy"
    if destination == source:
        raise ValueError("destination must differ from the source table")
    newest = _current(spark, root).where(F.col("table_name") == source)
    return catalog.replace_table(
        newest.select("row_key", "family", "qualifier", "value"), destination
    )


def student_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed student records; students lacking a required field go to a reject table."""
    recs, rejects = records.student_records(_current(spark, root))
    namespace, _ = run_namespace(spark, "student_records")
    catalog.create_table_as(rejects, f"{namespace}.student_rejects")
    return recs


def student_cells(spark: SparkSession, root: str) -> DataFrame:
    """Student records encoded back into cells."""
    recs, _ = records.student_records(_current(spark, root))
    return records.student_cells(recs)


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_changes")


def upsert_cells(spark: SparkSession, root: str) -> DataFrame:
    """The store after the batch's puts."""
    return changes.upsert_cells(_current(spark, root), _changes(spark, root))


def delete_cells(spark: SparkSession, root: str) -> DataFrame:
    """The store after the batch's deletes."""
    return changes.delete_cells(_current(spark, root), _changes(spark, root))


def append_cells(spark: SparkSession, root: str) -> DataFrame:
    """The store after the batch's appends."""
    return changes.append_cells(_current(spark, root), _changes(spark, root))


def increment_cells(spark: SparkSession, root: str) -> DataFrame:
    """The store after the batch's increments; rejected increments are written aside."""
    result = changes.increment_cells(_current(spark, root), _changes(spark, root))
    namespace, _ = run_namespace(spark, "increment_cells")
    catalog.create_table_as(result.rejected_increments, f"{namespace}.rejected_increments")
    return result.table


def apply_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole mixed batch and write the result as a new version of the store."""
    result = changes.apply_changes(_current(spark, root), _changes(spark, root))
    namespace, _ = run_namespace(spark, "apply_mutations")
    catalog.create_table_as(result.quarantined, f"{namespace}.quarantined_changes")
    catalog.create_table_as(result.rejected_increments, f"{namespace}.rejected_increments")
    return catalog.create_table_as(result.table, f"{namespace}.store")


def store_version_history(
    spark: SparkSession, root: str, destination: str | None = None
) -> DataFrame:
    """Every stored version and what each further change batch made of it, read back.

    ``destination`` names the new history table; changes of unknown kind go to a table beside it,
    named like it with ``_quarantine`` at the end.
    """
    if destination is None:
        namespace, _ = run_namespace(spark, "store_version_history")
        destination = f"{namespace}.history"
    return history.record_batches(
        read_table(spark, root, "cell_versions"),
        read_table(spark, root, "cell_batches"),
        destination,
        f"{destination}_quarantine",
    )


def create_table_if_missing(spark: SparkSession, root: str) -> DataFrame:
    """Create the mechanics table in a namespace when missing, twice; the second is a no-op."""
    namespace, folder = run_namespace(spark, "fleet", create=False)
    ddl = ", ".join(
        f"{f.name} {f.dataType.simpleString()}"
        for f in read_table(spark, root, "mechanics").schema.fields
    )
    first = catalog.create_table_if_missing(spark, namespace, "mechanics", ddl, folder)
    second = catalog.create_table_if_missing(spark, namespace, "mechanics", ddl, folder)
    return first.unionByName(second)


def drop_table_and_empty_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Create then drop a mechanics table; its namespace goes too once empty."""
    namespace, _ = run_namespace(spark, "fleet")
    catalog.create_table_as(read_table(spark, root, "mechanics"), f"{namespace}.mechanics")
    return catalog.drop_table_and_empty_namespace(spark, namespace, "mechanics")


def copy_mechanics_table(spark: SparkSession, root: str) -> DataFrame:
    """A new table created from the mechanics dataset's schema and rows, read back."""
    namespace, _ = run_namespace(spark, "fleet")
    return catalog.create_table_as(read_table(spark, root, "mechanics"), f"{namespace}.mechanics")


# --- fleet -------------------------------------------------------------------------------

def repairs_join(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles joined to their mechanics, written as the repairs table."""
    repairs = fleet.repairs_join(
        read_table(spark, root, "vehicles"), read_table(spark, root, "mechanics")
    )
    namespace, _ = run_namespace(spark, "fleet")
    return catalog.create_table_as(repairs, f"{namespace}.repairs")


def mechanic_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Every mechanic with the sorted list of their vehicle ids."""
    mech = read_table(spark, root, "mechanics").select("mechanic_id")
    return fleet.mechanic_vehicles(mech, read_table(spark, root, "vehicles"))


def add_vehicle_list_column(spark: SparkSession, root: str) -> DataFrame:
    """The mechanics table widened with a backfilled vehicle-list column."""
    wide = fleet.mechanic_vehicles(
        read_table(spark, root, "mechanics"), read_table(spark, root, "vehicles"), "vehicles"
    )
    namespace, _ = run_namespace(spark, "fleet")
    return catalog.create_table_as(wide, f"{namespace}.mechanics")


def mechanic_workload(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and mileage per mechanic."""
    return fleet.mechanic_workload(
        read_table(spark, root, "mechanics"), read_table(spark, root, "vehicles")
    )


def registrations_by_brand(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR_FLEET
) -> DataFrame:
    """One year's first registrations per model brand."""
    return fleet.registrations_by_brand(
        read_table(spark, root, "vehicles"), read_table(spark, root, "vehicle_models"), year
    )


def top_brands(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR_FLEET, k: int = 3
) -> DataFrame:
    """The k brands with most first registrations in a year."""
    return fleet.top_brands(
        read_table(spark, root, "vehicles"), read_table(spark, root, "vehicle_models"), year, k
    )


def registrations_by_year_brand(spark: SparkSession, root: str) -> DataFrame:
    """First registrations per year and brand."""
    return fleet.registrations_by_year_brand(
        read_table(spark, root, "vehicles"), read_table(spark, root, "vehicle_models")
    )


def vehicle_owner_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per vehicle and numbered owner."""
    return fleet.vehicle_owner_pairs(read_table(spark, root, "vehicles"))


def vehicles_per_owner(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles owned per owner id, and how many of them as first owner."""
    return fleet.vehicles_per_owner(read_table(spark, root, "vehicles"))


def lookup_owner_records(spark: SparkSession, root: str) -> DataFrame:
    """Owner records of every owner a vehicle references."""
    return fleet.lookup_owner_records(
        read_table(spark, root, "vehicles"), fleet.owner_records(_current(spark, root))
    )


def vehicle_register(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle with its model and its current owner's name and address."""
    return fleet.vehicle_register(
        read_table(spark, root, "vehicles"),
        read_table(spark, root, "vehicle_models"),
        fleet.owner_records(_current(spark, root)),
    )


def update_owner_address(spark: SparkSession, root: str) -> DataFrame:
    """Owners with addresses updated from the change batch, written as a new table."""
    updated = fleet.update_owner_address(
        fleet.owner_records(_current(spark, root)), fleet.address_updates(_changes(spark, root))
    )
    namespace, _ = run_namespace(spark, "fleet")
    return catalog.create_table_as(updated, f"{namespace}.owners")


def rebalance_mechanics(spark: SparkSession, root: str) -> DataFrame:
    """All vehicles shared evenly among the mechanics with as few moves as possible."""
    return assignment.rebalance_mechanics(
        read_table(spark, root, "vehicles"), read_table(spark, root, "mechanics")
    )


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Ids that vehicles, sales and products refer to but that their target tables lack."""
    vehicles, products = read_table(spark, root, "vehicles"), read_table(spark, root, "product_dim")
    owners = fleet.owner_records(_current(spark, root))
    return links.broken_links(
        {
            "vehicle_model": (vehicles, "model_id", read_table(spark, root, "vehicle_models")),
            "vehicle_mechanic": (vehicles, "mechanic_id", read_table(spark, root, "mechanics")),
            "vehicle_owner": (fleet.vehicle_owner_pairs(vehicles), "owner_id", owners),
            "sale_product": (read_table(spark, root, "sale_records"), "product_id", products),
            "product_category": (products, "category_id", read_table(spark, root, "category_dim")),
        }
    )


def forget_owners(
    spark: SparkSession, root: str, store_table: str | None = None, vehicle_table: str | None = None
) -> DataFrame:
    """Erase owners who asked for it from the store's history and the vehicles; one receipt each.

    ``store_table`` and ``vehicle_table`` name the new tables without these owners.
    """
    if store_table is None or vehicle_table is None:
        namespace, _ = run_namespace(spark, "forget_owners")
        store_table = store_table or f"{namespace}.cell_versions"
        vehicle_table = vehicle_table or f"{namespace}.vehicles"
    erased = erasure.forget_owners(
        read_table(spark, root, "cell_versions"),
        read_table(spark, root, "vehicles"),
        erasure.erasure_requests(_changes(spark, root)),
    )
    catalog.create_table_as(erased.versions, store_table)
    catalog.create_table_as(erased.vehicles, vehicle_table)
    return erased.receipts


# --- listening log -----------------------------------------------------------------------

def _plays(spark: SparkSession, root: str) -> DataFrame:
    # The totals need no line ids, so the scan reads the lines alone.
    return logs.valid_listens(read_table(spark, root, "listen_log"), logs.LISTEN_COLUMNS[1:])


def ingest_listen_log(spark: SparkSession, root: str) -> DataFrame:
    """Validate the log; store valid plays as a typed table and bad lines in a quarantine."""
    parsed = logs.parse_listen_lines(read_table(spark, root, "listen_log"))
    namespace, folder = run_namespace(spark, "listen_log")
    valid, _, counts = logs.ingest_log(
        parsed, f"{folder}/lines", logs.LISTEN_COLUMNS, namespace, "listen_log"
    )
    catalog.create_table_as(counts, f"{namespace}.listen_log_counts")
    return valid


def recover_quarantined_listens(spark: SparkSession, root: str) -> DataFrame:
    """Store the log, then move quarantined lines that only had wrong separators to the plays."""
    parsed = logs.parse_listen_lines(read_table(spark, root, "listen_log"))
    namespace, folder = run_namespace(spark, "recovery")
    logs.ingest_log(parsed, f"{folder}/lines", logs.LISTEN_COLUMNS, namespace, "listen_log")
    return recovery.recover_listens(
        spark, f"{namespace}.listen_log_quarantine", f"{namespace}.listen_log_valid"
    )


def log_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file of the listening and shop logs: lines, valid lines and quarantined lines."""
    listen = logs.quality_by_file(
        logs.parse_listen_lines(read_table(spark, root, "listen_log")), "listen_log"
    )
    shop = logs.quality_by_file(
        logs.parse_shop_lines(read_table(spark, root, "shop_log")), "shop_log"
    )
    return listen.unionByName(shop)


def merge_listens(spark: SparkSession, root: str) -> DataFrame:
    """Counters summed per user and track."""
    return listens.merge_listens(_plays(spark, root))


def track_stats(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, any-row listeners and score per track."""
    return listens.track_stats(listens.merge_listens(_plays(spark, root)))


def hit_parade(spark: SparkSession, root: str) -> DataFrame:
    """The ranked chart of listened tracks, written as a table and read back."""
    chart = listens.hit_parade(listens.track_stats(listens.merge_listens(_plays(spark, root))))
    namespace, _ = run_namespace(spark, "hit_parade")
    return catalog.create_table_as(chart, f"{namespace}.chart")


def hit_parade_any_listener(spark: SparkSession, root: str) -> DataFrame:
    """The chart counting every user with a row as a listener."""
    stats = listens.track_stats(listens.merge_listens(_plays(spark, root)))
    return listens.hit_parade(stats, any_listener=True)


def _stored_listens(spark: SparkSession, root: str) -> DataFrame:
    return listens.stored_listens(_current(spark, root))


def load_listens_replace(spark: SparkSession, root: str) -> DataFrame:
    """Stored listens with the log's sums overwriting matching pairs, written as a new table."""
    loaded = listens.load_listens_replace(
        _stored_listens(spark, root), listens.merge_listens(_plays(spark, root))
    )
    namespace, _ = run_namespace(spark, "listens")
    return catalog.create_table_as(loaded, f"{namespace}.listens")


def load_listens_accumulate(spark: SparkSession, root: str) -> DataFrame:
    """Stored listens with the log's sums added, written as a new table."""
    loaded = listens.load_listens_accumulate(
        _stored_listens(spark, root), listens.merge_listens(_plays(spark, root))
    )
    namespace, _ = run_namespace(spark, "listens")
    return catalog.create_table_as(loaded, f"{namespace}.listens")


def listen_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Glued user+track keys that two distinct pairs would share."""
    pairs = (
        listens.merge_listens(_plays(spark, root))
        .select(*listens.PAIR)
        .unionByName(_stored_listens(spark, root).select(*listens.PAIR))
    )
    return listens.listen_key_collisions(pairs)


def listening_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines, plays, skips and distinct users per log day."""
    parsed = logs.parse_listen_lines(read_table(spark, root, "listen_log"))
    parsed = parsed.select("src", *logs.LISTEN_COLUMNS, "is_valid")
    return listens.listening_by_day(keep_rows(parsed, "is_valid"))


def daily_chart_moves(spark: SparkSession, root: str) -> DataFrame:
    """The hit parade of every day, with each track's rank the day before and its best so far."""
    log = read_table(spark, root, "listen_log")
    parsed = logs.parse_listen_lines(log).select("src", *logs.LISTEN_COLUMNS[1:], "is_valid")
    partitions = 1 + log.count() // PLAYS_PER_TASK  # Parquet files know their number of rows
    return listens.daily_chart_moves(keep_rows(parsed, "is_valid"), partitions)


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many listeners of each first day come back on each later day."""
    parsed = logs.parse_listen_lines(read_table(spark, root, "listen_log"))
    parsed = parsed.select("src", "user_id", "local_plays", "radio_plays", "is_valid")
    return listens.listener_retention(keep_rows(parsed, "is_valid"))


def user_listening_totals(spark: SparkSession, root: str) -> DataFrame:
    """Plays, skips and distinct tracks per user."""
    return listens.user_listening_totals(_plays(spark, root))


def approx_track_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per track."""
    return listens.approx_track_listeners(_plays(spark, root))


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based position of every log line in (src, line_no) order."""
    log = read_table(spark, root, "listen_log").select("src", "line_no")
    return with_position(log, ["src", "line_no"], "pos").select("line_no", "pos")


# --- matrices ----------------------------------------------------------------------------

def _matrices(spark: SparkSession, root: str) -> DataFrame:
    m, _ = matrix.parse_matrix_lines(read_table(spark, root, "matrix_lines"))
    return m


def load_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed matrices in row form; malformed ones are written to a report."""
    m, report = matrix.parse_matrix_lines(read_table(spark, root, "matrix_lines"))
    namespace, _ = run_namespace(spark, "matrix")
    catalog.create_table_as(report, f"{namespace}.malformed")
    return m


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of every matrix."""
    return matrix.matrix_shape(_matrices(spark, root))


def matrix_get(spark: SparkSession, root: str) -> DataFrame:
    """Cells of A at (i, i mod n_cols)."""
    a = matrix.pick(_matrices(spark, root), "A")
    return matrix.matrix_get(a, matrix.diagonal_positions(a))


def matrix_equals(spark: SparkSession, root: str) -> DataFrame:
    """Equality of (A, A_copy) and (A, C)."""
    return matrix.matrix_equals(_matrices(spark, root), [("A", "A_copy"), ("A", "C")])


def matrix_add(spark: SparkSession, root: str) -> DataFrame:
    """A + C."""
    m = _matrices(spark, root)
    return matrix.matrix_add(matrix.pick(m, "A"), matrix.pick(m, "C"))


def matrix_transpose(spark: SparkSession, root: str) -> DataFrame:
    """Transpose of A."""
    return matrix.matrix_transpose(matrix.pick(_matrices(spark, root), "A"))


def matrix_multiply(spark: SparkSession, root: str) -> DataFrame:
    """A · B."""
    m = _matrices(spark, root)
    return matrix.matrix_multiply(matrix.pick(m, "A"), matrix.pick(m, "B"))


def matrix_power(spark: SparkSession, root: str, p: int = 4) -> DataFrame:
    """B to the power p."""
    return matrix.matrix_power(matrix.pick(_matrices(spark, root), "B"), p)


def scale_vectors(spark: SparkSession, root: str, c: int = 3) -> DataFrame:
    """Rows of A times c."""
    return matrix.scale_vectors(matrix.pick(_matrices(spark, root), "A"), c)


def outer_products(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise outer products of A and C."""
    m = _matrices(spark, root)
    return matrix.outer_products(matrix.pick(m, "A"), matrix.pick(m, "C"))


def matrix_to_text(spark: SparkSession, root: str) -> DataFrame:
    """A as parenthesized text lines, also written as a text file in row order."""
    a = matrix.pick(_matrices(spark, root), "A")
    matrix.write_matrix_text(a, run_folder(spark, "matrix_text"))
    return matrix.matrix_to_text(a)


def row_is_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Ascending and strictly descending flags per matrix row."""
    return matrix.row_is_sorted(_matrices(spark, root))


# --- stored sales and catalogue ----------------------------------------------------------

def _sales_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "sale_records"),
        read_table(spark, root, "product_dim"),
        read_table(spark, root, "category_dim"),
    )


def denormalize_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its resolved category label, written as a new table."""
    out = store.denormalize_sales(*_sales_tables(spark, root))
    namespace, _ = run_namespace(spark, "sales")
    return catalog.create_table_as(out, f"{namespace}.sales_denormalized")


def sale_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose stored label disagrees with the resolved one."""
    return store.sale_label_audit(*_sales_tables(spark, root))


def sales_count_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category across the normalized tables."""
    return store.sales_count_by_category(*_sales_tables(spark, root))


def sales_count_denormalized(spark: SparkSession, root: str) -> DataFrame:
    """Sales per stored label."""
    return store.sales_count_denormalized(read_table(spark, root, "sale_records"))


def insert_enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every stored sale with its label into an empty sales table; rejects aside."""
    sales_, products, categories = _sales_tables(spark, root)
    accepted, rejected = store.enrich_sales(sales_, products, categories)
    namespace, _ = run_namespace(spark, "sales")
    empty = spark.createDataFrame([], accepted.schema)
    target = catalog.create_table_as(empty, f"{namespace}.sales")
    merged = store.upsert_by_key(target, accepted, ["sale_id"])
    catalog.create_table_as(rejected, f"{namespace}.sales_rejected")
    return catalog.create_table_as(merged, f"{namespace}.sales_v1")


def lookup_price(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue price of every sold product, -1.0 when missing."""
    return store.lookup_price(
        read_table(spark, root, "sale_records"), read_table(spark, root, "product_dim")
    )


def price_range(
    spark: SparkSession, root: str, lo: float = 50.0, hi: float = 100.0
) -> DataFrame:
    """Products priced strictly between lo and hi."""
    return store.price_range(read_table(spark, root, "product_dim"), lo, hi)


def apply_discount(spark: SparkSession, root: str, percent: float = 10) -> DataFrame:
    """Catalogue prices cut by a percentage."""
    return store.apply_discount(read_table(spark, root, "product_dim"), percent)


def weighted_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Category price averages weighted by product sales."""
    return store.weighted_average_price(
        read_table(spark, root, "sale_records"), read_table(spark, root, "product_dim")
    )


def also_bought(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every product, the k others that most of its buyers also bought."""
    return basket.also_bought(read_table(spark, root, "sale_records"), k)


# --- shop log ----------------------------------------------------------------------------

def _sales(spark: SparkSession, root: str) -> DataFrame:
    return logs.valid_sales(read_table(spark, root, "shop_log"), logs.SHOP_COLUMNS[1:])


def ingest_shop_log(spark: SparkSession, root: str) -> DataFrame:
    """Validate the shop log; store valid sales typed and bad lines in a quarantine."""
    parsed = logs.parse_shop_lines(read_table(spark, root, "shop_log"))
    namespace, folder = run_namespace(spark, "shop_log")
    valid, _, counts = logs.ingest_log(
        parsed, f"{folder}/lines", logs.SHOP_COLUMNS, namespace, "shop_log"
    )
    catalog.create_table_as(counts, f"{namespace}.shop_log_counts")
    return valid


def revenue_for_year(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR_SHOP
) -> DataFrame:
    """Total price of one year's sales."""
    return sales.revenue_for_year(_sales(spark, root), year)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category, also written as category:revenue text lines."""
    out = cut_lineage(sales.revenue_by_category(_sales(spark, root)))
    catalog.write_text_lines(out, "line", run_folder(spark, "revenue_by_category"))
    return out


def best_seller_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling product per category, also written as category:product text lines."""
    out = cut_lineage(sales.best_seller_by_category(_sales(spark, root)))
    catalog.write_key_value_text(out, "category", "product", run_folder(spark, "best_seller"))
    return out


def top_products_by_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best-selling products per category."""
    return sales.top_products_by_category(_sales(spark, root), k)


def revenue_by_store_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and line count per store and year."""
    return sales.revenue_by_store_year(_sales(spark, root))


def revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and line count per year."""
    return sales.revenue_by_year(_sales(spark, root))


def sales_of_year(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR_SHOP
) -> DataFrame:
    """One year's sale lines."""
    return sales.sales_of_year(logs.valid_sales(read_table(spark, root, "shop_log")), year)


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of price per category."""
    return sales.approx_price_quantiles_by_category(_sales(spark, root))


# --- feed (batch forms) ------------------------------------------------------------------

def _pubs(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return feed.publications(read_table(spark, root, "feed"), columns)


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag occurrence with its message and field position."""
    return feed.extract_hashtags(_pubs(spark, root, ["line"]))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags with at least 1% of all occurrences."""
    return feed.approx_top_hashtags(feed.extract_hashtags(_pubs(spark, root, ["line"])))


def letter_count(spark: SparkSession, root: str) -> DataFrame:
    """Non-space characters per topic."""
    return feed.letter_count(_pubs(spark, root, ["topic", "line"]))




# --- streams -----------------------------------------------------------------------------
# Each stream job reads its table in ``root`` as a file stream and runs to the end of the input.


def _stream(run, spark: SparkSession, root: str, job: str, source: str, **kw) -> DataFrame:
    return run(spark, root, run_folder(spark, job), source, **kw)


def stream_ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed streamed into a catalog table, one row per message."""
    namespace, _ = run_namespace(spark, "feed")
    return _stream(
        pipelines.ingest_feed, spark, root, "stream_ingest_feed", "feed.parquet",
        table=f"{namespace}.feed",
    )


def vehicle_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Sightings streamed into a tracing table, and every vehicle's stops read from it."""
    namespace, folder = run_namespace(spark, "tracing")
    events = file_stream(spark, root, SCHEMAS["events"], "events.parquet")
    traced = tracing.trace_vehicles(events, f"{namespace}.sightings", f"{folder}/checkpoint")
    return journeys.vehicle_journeys(traced)


def stream_window_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per 4-second window: points, points inside the unit circle and four times their share."""
    return _stream(pipelines.window_ratio, spark, root, "stream_window_ratio", "feed.parquet")


def stream_smoothed_ratio(spark: SparkSession, root: str) -> DataFrame:
    """The halving-smoothed window ratio over every window from the first to the last."""
    return _stream(pipelines.smoothed_ratio, spark, root, "stream_smoothed_ratio", "feed.parquet")


def stream_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent hashtags of every one-second window."""
    return _stream(pipelines.top_hashtags, spark, root, "stream_top_hashtags", "feed.parquet")


def stream_top_hashtags_sliding(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent hashtags of every 20-second window starting each 3 seconds."""
    return _stream(
        pipelines.top_hashtags, spark, root, "stream_top_hashtags_sliding", "feed.parquet",
        size="20 seconds", slide="3 seconds",
    )


def hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running total of every hashtag over the feed."""
    return _stream(pipelines.hashtag_totals, spark, root, "hashtag_totals", "feed.parquet")


def stream_topic_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current message of each topic, kept by a stream over the feed."""
    return _stream(pipelines.topic_latest, spark, root, "stream_topic_latest", "feed.parquet")


def stream_topic_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered to each subscriber, from the streamed feed."""
    return _stream(pipelines.topic_delivery, spark, root, "stream_topic_delivery", "feed.parquet")


def stream_hit_parade(spark: SparkSession, root: str) -> DataFrame:
    """The hit parade kept by a stream over the listening log."""
    return _stream(pipelines.hit_parade, spark, root, "stream_hit_parade", "listen_log.parquet")


def stream_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per-category revenue kept by a stream over the shop log."""
    return _stream(
        pipelines.revenue_by_category, spark, root, "stream_revenue_by_category",
        "shop_log.parquet",
    )
