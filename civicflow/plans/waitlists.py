"""School waitlists: sheet rows located through the school directory and compared
with the last published feed.

The sheet spells school names its own way, so names go through an alias crosswalk
and a shared institution-name key before they meet the directory. Each run reads the
prior snapshot from the last committed version of its own published feed, so the
changes measure movement since the last publish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import lenient_int, recover_field, school_name_key
from civicflow.functions.text import is_blank
from civicflow.operators.filters import flag_and_status, require_non_blank
from civicflow.operators.nearest import nearest_lower
from civicflow.operators.joins import apply_aliases, conflicting_keys, enrich_by_name, snapshot_delta, unique_prior
from civicflow.operators.quality import check_feed, feed_gate
from civicflow.plans import sql_parts as q
from civicflow.plans.params import DEFAULT, OPEN_SCHOOL_STATUSES
from civicflow.plans.staging import COUNT_COLUMNS, stage_prior_waitlist, stage_schools, stage_waitlist
from civicflow.session import fresh_dir, read_table
from civicflow.sinks.publish import CheckFailed, feed_store, publish_dataset, publish_feed, read_published, refuse_type_changes
from civicflow.sinks.writers import written_once
from civicflow.sources.files import PRIOR_SCHEMA, SCHOOL_WAITLISTS_SCHEMA, has_published, read_prior_snapshot

PRIOR_KEYS = ["school", "grade", "program_code"]
FEED_NAME = "school_waitlists"
MAP_NAME = "school_map"

MART_COLUMNS = ["school", "grade", "program", "program_code", "initial_waitlist", "current_waitlist",
                "offers_made", "offers_last_year", "lat", "lng", "address", "neighborhood",
                "prior_waitlist", "prior_offers_made", "waitlist_change", "offers_change",
                "prior_data_as_of", "data_as_of"]


def school_waitlists(sheet: DataFrame, aliases: DataFrame, directory: DataFrame, prior: DataFrame,
                     as_of: str = DEFAULT.as_of) -> DataFrame:
    """The waitlists mart.

    ``prior`` is already staged (school, grade, program_code, prior measures). Sheet
    rows are joined to the directory on the name key (k directory rows give k rows),
    then left-joined to the de-duplicated prior on the sheet's own name, the recovered
    grade and the program code.
    """
    w = stage_waitlist(sheet, aliases)
    s = stage_schools(directory).select("name_key", "lat", "lng", "address", "neighborhood")
    located = enrich_by_name(w, s)
    p = unique_prior(prior, PRIOR_KEYS)
    joined = snapshot_delta(located, p, ["school_name", "grade", "program_code"], PRIOR_KEYS,
                            [("current_waitlist", "prior_waitlist", "waitlist_change"),
                             ("offers_made", "prior_offers_made", "offers_change")])
    return joined.select(
        located["school_name"].alias("school"), located["grade"], F.col("program_name").alias("program"),
        located["program_code"], *COUNT_COLUMNS, "lat", "lng", "address", "neighborhood",
        "prior_waitlist", "prior_offers_made", "waitlist_change", "offers_change", "prior_data_as_of",
        F.lit(as_of).cast("timestamp_ntz").alias("data_as_of"))


def publish_waitlists(spark: SparkSession, sheet: DataFrame, aliases: DataFrame, directory: DataFrame,
                      publish_root: str, as_of: str = DEFAULT.as_of,
                      bootstrap_prior: DataFrame | None = None) -> DataFrame:
    """One weekly run: read the prior from the last committed feed, build the mart,
    check it, and publish it as a CSV dataset and as the JSON feed the next run reads.

    ``bootstrap_prior`` is a feed published before this store existed; it is used only
    while the store has no committed version. A prior key with conflicting rows stops
    the run with :class:`CheckFailed` before anything is written. The mart is written
    once and both exports read that copy. Returns the published rows, read back from
    the feed.
    """
    if bootstrap_prior is not None and not has_published(spark, publish_root, FEED_NAME):
        prior = stage_prior_waitlist(bootstrap_prior)
    else:
        prior = read_prior_snapshot(spark, publish_root, FEED_NAME)
    conflicts = conflicting_keys(prior, PRIOR_KEYS)
    if conflicts:
        raise CheckFailed(f"prior snapshot has {conflicts} keys with conflicting rows; nothing was published")
    with written_once(school_waitlists(sheet, aliases, directory, prior, as_of), "school-waitlists-mart") as mart:
        # The feed has no id or name column, so its feed-contract violations are
        # recorded with the version rather than enforced.
        violations = {"feed contract violations": [r["rule"] for r in check_feed(mart, FEED_NAME).collect()]}
        refuse_type_changes(mart, feed_store(spark, publish_root, FEED_NAME), FEED_NAME)  # before either is written
        publish_dataset(mart, publish_root, FEED_NAME)
        published = publish_feed(mart, publish_root, FEED_NAME, checks=violations)
    return read_published(spark, feed_store(spark, publish_root, FEED_NAME), published.commit, "feed",
                          SCHOOL_WAITLISTS_SCHEMA)


def school_map(mart: DataFrame, as_of: str = DEFAULT.as_of) -> DataFrame:
    """One point for each school and place of the waitlists mart, with its programs and the
    children waiting for them. Rows that no map can place are left out.

    The id spells out school and place, so it never changes with the waitlists, and two
    points can't share one, as they could with a hash.
    """
    place = ["school", "lat", "lng", "address", "neighborhood"]
    points = mart.distinct().where(is_placed()).groupBy(place).agg(
        F.countDistinct(F.struct("grade", "program_code")).alias("programs"), F.sum("current_waitlist").alias("current_waitlist"))
    return points.select(
        F.to_json(F.struct(*place), {"ignoreNullFields": "false"}).alias("id"), F.col("school").alias("name"), "lat", "lng", "address",
        "neighborhood", "programs", "current_waitlist", F.lit(as_of).cast("timestamp_ntz").alias("data_as_of"))


def is_placed() -> Column:
    """Whether a row has both coordinates or an address."""
    return (F.col("lat").isNotNull() & F.col("lng").isNotNull()) | ~is_blank(F.col("address"))


def publish_school_map(mart: DataFrame, publish_root: str, as_of: str = DEFAULT.as_of) -> DataFrame:
    """Check the school map against the feed contract and publish it. The version's commit
    record says how many waitlist rows have no place on it. Returns the published rows."""
    spark = mart.sparkSession
    with written_once(mart, "school-waitlists-mart") as rows, written_once(school_map(rows, as_of), "school-map") as points:
        failed = feed_gate(points, MAP_NAME, ["id", "name"])
        if failed:
            raise CheckFailed(f"{MAP_NAME}: failed checks {', '.join(failed)}")
        published = publish_feed(points, publish_root, MAP_NAME, checks={"rows without a place": rows.distinct().where(~is_placed()).count()})
    return read_published(spark, feed_store(spark, publish_root, MAP_NAME), published.commit, "feed")


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, tables: str):
    return (read_table(spark, tables, "waitlist_sheet"), read_table(spark, tables, "school_aliases"),
            read_table(spark, tables, "school_directory"))


def public_active_schools(spark: SparkSession, tables: str) -> DataFrame:
    """Directory schools that are public and active or pending (no coordinate filter)."""
    raw = read_table(spark, tables, "school_directory")
    return raw.filter(flag_and_status(F.col("public_yesno"), F.col("status"), OPEN_SCHOOL_STATUSES)).select(
        "school", "status")


PUBLIC_ACTIVE_SCHOOLS_SQL = """
select school, status from school_directory where public_yesno and status in ('Active', 'Pending')
"""


def nonblank_school_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Sheet rows whose school name is present and not blank."""
    return require_non_blank(read_table(spark, tables, "waitlist_sheet"), "school_name")


_NAMED = "select * from waitlist_sheet where school_name is not null and trim(school_name) <> ''"
NONBLANK_SCHOOL_FILTER_SQL = _NAMED


def alias_crosswalk(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct sheet school name with its directory spelling."""
    sheet = read_table(spark, tables, "waitlist_sheet")
    names = sheet.select("school_name").filter(~is_blank(F.col("school_name"))).distinct()
    return apply_aliases(names, "school_name", read_table(spark, tables, "school_aliases"), "aliased")


_CROSSWALK = "(select alias, min(canonical) as canonical from school_aliases group by alias)"
ALIAS_CROSSWALK_SQL = f"""
select n.school_name, coalesce(a.canonical, n.school_name) as aliased
from (select distinct school_name from ({_NAMED}) s) n left join {_CROSSWALK} a on a.alias = n.school_name
"""


def grade_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Blank sheet grades recovered from the concatenated key."""
    sheet = require_non_blank(read_table(spark, tables, "waitlist_sheet"), "school_name")
    return sheet.select("concat_key", "school_name", "grade", "program_code", recover_field(
        F.col("grade"), F.col("concat_key"), F.col("school_name"), F.col("program_code")).alias("recovered_grade"))


def waitlist_counts_cast(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct count text of the sheet with its lenient integer value."""
    sheet = read_table(spark, tables, "waitlist_sheet")
    texts = None
    for c in COUNT_COLUMNS:
        part = sheet.select(F.col(c).alias("text"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", lenient_int(F.col("text")).alias("value"))


WAITLIST_COUNTS_CAST_SQL = f"""
select text, {q.int_of('text')} as value from (
  select initial_waitlist as text from waitlist_sheet union select current_waitlist from waitlist_sheet
  union select offers_made from waitlist_sheet union select offers_last_year from waitlist_sheet) t
where text is not null
"""


def school_name_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct school name of directory, sheet and alias targets with its key."""
    names = (read_table(spark, tables, "school_directory").select(F.col("school").alias("name"))
             .unionByName(read_table(spark, tables, "waitlist_sheet").select(F.col("school_name").alias("name")))
             .unionByName(read_table(spark, tables, "school_aliases").select(F.col("canonical").alias("name"))))
    names = names.filter(F.col("name").isNotNull()).distinct()
    return names.select("name", school_name_key(F.col("name")).alias("name_key"))


def stage_schools_query(spark: SparkSession, tables: str) -> DataFrame:
    """Public, active or pending schools with coordinate text and a name key."""
    return stage_schools(read_table(spark, tables, "school_directory"))


def stage_waitlist_query(spark: SparkSession, tables: str) -> DataFrame:
    """Staged sheet rows: aliased name key, recovered grade, integer counts."""
    sheet, aliases, _ = _inputs(spark, tables)
    return stage_waitlist(sheet, aliases)


def stage_prior_waitlist_query(spark: SparkSession, tables: str) -> DataFrame:
    """The prior published feed as prior measures."""
    return stage_prior_waitlist(read_table(spark, tables, "prior_waitlist_feed"))


_PRIOR = f"""
select school, grade, program_code, current_waitlist as prior_waitlist, offers_made as prior_offers_made,
       {q.utc_of('data_as_of')} as prior_data_as_of
from prior_waitlist_feed
"""
STAGE_PRIOR_WAITLIST_SQL = _PRIOR


def directory_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Staged sheet rows with directory coordinates, address and neighborhood."""
    sheet, aliases, directory = _inputs(spark, tables)
    w = stage_waitlist(sheet, aliases).select("school_name", "grade", "program_code", "name_key")
    s = stage_schools(directory).select("name_key", "school", "lat", "lng", "address", "neighborhood")
    return enrich_by_name(w, s).select("school_name", "grade", "program_code", "name_key", "school",
                                       "lat", "lng", "address", "neighborhood")


def waitlist_snapshot_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Staged sheet rows compared with the prior snapshot (no directory join)."""
    sheet, aliases, _ = _inputs(spark, tables)
    w = stage_waitlist(sheet, aliases)
    prior = stage_prior_waitlist(read_table(spark, tables, "prior_waitlist_feed"))
    if conflicting_keys(prior, PRIOR_KEYS):  # checked first: Spark drops a check in a column that nobody reads
        raise CheckFailed("prior snapshot has conflicting rows for one key")
    p = unique_prior(prior, PRIOR_KEYS)
    joined = snapshot_delta(w, p, ["school_name", "grade", "program_code"], PRIOR_KEYS,
                            [("current_waitlist", "prior_waitlist", "waitlist_change"),
                             ("offers_made", "prior_offers_made", "offers_change")])
    return joined.select(w["school_name"], w["grade"], w["program_code"], "current_waitlist", "offers_made",
                         "prior_waitlist", "prior_offers_made", "prior_data_as_of", "waitlist_change",
                         "offers_change")


def school_waitlists_mart(spark: SparkSession, tables: str) -> DataFrame:
    """The waitlists mart against the given prior feed, without publishing."""
    sheet, aliases, directory = _inputs(spark, tables)
    prior = stage_prior_waitlist(read_table(spark, tables, "prior_waitlist_feed"))
    return school_waitlists(sheet, aliases, directory, prior)


def school_waitlists_publish(spark: SparkSession, tables: str) -> DataFrame:
    """First publish into a new store, seeded with the last feed published before it."""
    sheet, aliases, directory = _inputs(spark, tables)
    return publish_waitlists(spark, sheet, aliases, directory, fresh_dir(spark, "publish"),
                             bootstrap_prior=read_table(spark, tables, "prior_waitlist_feed"))


def school_waitlists_rerun(spark: SparkSession, tables: str) -> DataFrame:
    """Two consecutive weekly runs on one store; returns the second run's rows.

    The second run reads only the first run's committed feed, so its changes are 0
    and directory fan-out does not compound.
    """
    sheet, aliases, directory = _inputs(spark, tables)
    root = fresh_dir(spark, "publish")
    publish_waitlists(spark, sheet, aliases, directory, root,
                      bootstrap_prior=read_table(spark, tables, "prior_waitlist_feed"))
    return publish_waitlists(spark, sheet, aliases, directory, root, as_of="2026-08-22 12:00:00")


def school_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Directory name keys held by more than one staged school (they fan waitlist rows out)."""
    s = stage_schools(read_table(spark, tables, "school_directory")).filter(F.col("name_key").isNotNull())
    return (s.groupBy("name_key").agg(F.count(F.lit(1)).alias("directory_rows"),
                                      F.countDistinct("school").alias("schools"))
            .filter(F.col("directory_rows") >= 2))


def unmatched_waitlist_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Staged sheet rows that find no directory school and so vanish from the mart."""
    sheet, aliases, directory = _inputs(spark, tables)
    w = stage_waitlist(sheet, aliases)
    s = stage_schools(directory).select("name_key")
    return w.join(s, "name_key", "left_anti").select("school_name", "grade", "program_code", "name_key")


def vanished_waitlist_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Prior-snapshot keys that no longer appear in this week's sheet."""
    sheet, aliases, _ = _inputs(spark, tables)
    w = stage_waitlist(sheet, aliases).select(F.col("school_name").alias("school"), "grade", "program_code")
    p = stage_prior_waitlist(read_table(spark, tables, "prior_waitlist_feed")).select(*PRIOR_KEYS)
    cond = (p["school"] == w["school"]) & (p["grade"] == w["grade"]) & (p["program_code"] == w["program_code"])
    return p.join(w, cond, "left_anti").distinct()


def waitlist_offer_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Offers made against the initial waitlist, per school and program, over all grades.

    The sheet can repeat a line exactly; repeated lines are counted once. The rate is
    NULL when the initial waitlist total is 0 or unknown.
    """
    sheet, aliases, _ = _inputs(spark, tables)
    lines = stage_waitlist(sheet, aliases).distinct()
    sums = lines.groupBy("school_name", "program_code").agg(
        F.sum("initial_waitlist").alias("initial_waitlist"), F.sum("offers_made").alias("offers_made"))
    rate = F.when(F.col("initial_waitlist") > 0, F.col("offers_made") / F.col("initial_waitlist"))
    return sums.withColumn("offer_rate", rate)


def _first_waitlists(spark: SparkSession, tables: str) -> DataFrame:
    """The waitlists mart of a first publish, with nothing to compare it with."""
    return school_waitlists(*_inputs(spark, tables), spark.createDataFrame([], PRIOR_SCHEMA))


def nearest_shorter_waitlist(spark: SparkSession, tables: str) -> DataFrame:
    """For each school's grade and program, the nearest other school where the same program
    has a shorter waitlist, however far away."""
    columns = ["school", "grade", "program_code", "current_waitlist", "lat", "lng"]
    rows = _first_waitlists(spark, tables).select(columns).dropna().where("lat between -90 and 90 and lng between -180 and 180").distinct()
    found = nearest_lower(rows, ["grade", "program_code"], "school", "current_waitlist")
    return found.select(*columns, F.col("nearest_name").alias("nearest_school"), F.col("nearest_value").alias("nearest_waitlist"), "distance_km")


def school_map_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the waitlists as a map feed into a new store; returns the published points."""
    return publish_school_map(_first_waitlists(spark, tables), fresh_dir(spark, "publish"))
