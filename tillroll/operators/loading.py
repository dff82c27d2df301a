"""The incremental fact load, expressed as set operations over a batch of files.

The load takes files one at a time: a line becomes a fact unless a fact with the
same (OrderID, DateKey, Sales, CustomerID) was stored from an *earlier* file;
lines of one file never drop each other. Because every key that appears in a
file is stored by the end of that file (either now or before), the sequential
rule has a closed form: a line is stored exactly when its file is the first
file, in load order, holding its key, and no fact with the key was stored by an
earlier run. That turns a per-file loop into one grouping and one join, however
many files a batch holds. Nulls in the key match nulls, so a replayed file adds
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import null_safe_condition
from tillroll.operators.indexing import dense_index
from tillroll.operators.shared_keys import key_hash, marked
from tillroll.session import cut_lineage, stored

MATCH_KEY = ["OrderID", "DateKey", "Sales", "CustomerID"]

FACT = "fact"
REPLAYED = "replayed"
NO_CATEGORY = "no_category"

FACT_COLUMNS = [
    "SalesKey",
    "OrderID",
    "DateKey",
    "CategoryKey",
    "CustomerID",
    "Segment",
    "City",
    "State",
    "Region",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
    "IsHoliday",
]

# What a fact takes from a staged line.
FACT_SOURCE = [
    "RowID",
    "OrderID",
    "DateKey",
    "Category",
    "SubCategory",
    "CustomerID",
    "Segment",
    "City",
    "State",
    "Region",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
    "SourceFile",
]


def order_staged(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each staged line's ``LoadOrder`` from the file order table."""
    order = files.select("SourceFile", "LoadOrder")
    return staged.join(order, "SourceFile")


def classify_lines(staged: DataFrame, existing_facts: DataFrame | None = None, small: bool = False) -> DataFrame:
    """Give every staged line (with ``LoadOrder``) its ``Fate``.

    ``no_category`` when Category or SubCategory is null; ``replayed`` when a
    fact with its key came from an earlier file or an earlier run; ``fact``
    otherwise. ``FirstLoad`` is the first load order holding the key (0 when an
    earlier run stored it).

    Few keys occur in more than one file. A grouping by a hash of the key finds them, and
    only lines that may have one of them are compared by the key itself; all
    others are facts and are never shuffled. The first load per key is a grouping (partial
    aggregation absorbs hot keys) joined back on the key, rather than a window that would
    hold a whole key group in one task. Their fate is stored, so that the result can be read often
    at little cost. For a ``small`` batch that search costs more than it saves, so all its lines
    are compared.
    """
    has_category = F.col("Category").isNotNull() & F.col("SubCategory").isNotNull()
    keyed = staged.where(has_category).select(*MATCH_KEY, "LoadOrder")
    earlier = None
    if existing_facts is not None:
        earlier = facts_sharing_keys(existing_facts, keyed).select(*MATCH_KEY, F.lit(0).alias("LoadOrder"))
        keyed = keyed.unionByName(earlier)
    if small:
        return with_fate(first_loads(staged.where(has_category), earlier), staged.where(~has_category), has_category)
    loads = keyed.groupBy(key_hash(MATCH_KEY).alias("hash")).agg(F.min("LoadOrder").alias("first"), F.max("LoadOrder").alias("last"))
    repeated = stored(loads.where("first < last").select("hash"), "repeated-keys")
    tagged = marked(staged, MATCH_KEY, repeated, "_repeated").withColumn("_repeated", F.col("_repeated") & has_category)
    judged = stored(first_loads(stored(tagged.where("_repeated").drop("_repeated"), "repeated-lines"), earlier), "judged-lines")
    return with_fate(judged, tagged.where("NOT _repeated").drop("_repeated"), has_category)


def with_fate(judged: DataFrame, others: DataFrame, has_category: Column) -> DataFrame:
    """``judged`` and the ``others``, which are facts if they have a category."""
    fate = F.when(has_category, F.lit(FACT)).otherwise(F.lit(NO_CATEGORY))
    first = F.when(has_category, F.col("LoadOrder"))
    return judged.unionByName(others.withColumn("FirstLoad", first).withColumn("Fate", fate))


def first_loads(candidates: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Lines with a category with their ``FirstLoad`` and ``Fate``; ``earlier`` has the keys of stored facts."""
    keyed = candidates.select(*MATCH_KEY, "LoadOrder")
    if earlier is not None:
        keyed = keyed.unionByName(earlier)
    firsts = keyed.groupBy(*MATCH_KEY).agg(F.min("LoadOrder").alias("FirstLoad"))
    renamed = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in MATCH_KEY], "FirstLoad")
    cond = None
    for k in MATCH_KEY:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = term if cond is None else cond & term
    return (
        candidates.join(renamed, cond, "left")
        .withColumn("Fate", F.when(F.col("LoadOrder") == F.col("FirstLoad"), F.lit(FACT)).otherwise(F.lit(REPLAYED)))
        .drop(*[f"_k_{k}" for k in MATCH_KEY])
    )


def unstored_lines(lines: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """The lines of one file whose match key no stored fact has."""
    held = facts_sharing_keys(existing_facts, lines).select(*MATCH_KEY)
    return lines.join(held, null_safe_condition(lines, held, MATCH_KEY), "left_anti")


def facts_sharing_keys(existing_facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored facts whose match key occurs among ``candidates``.

    The batch's DateKey range (and null dates, when it has any) is passed to the
    fact scan as a literal filter; fact files are written sorted by DateKey, so
    Parquet skips the row groups outside the range. The remaining facts are
    semi-joined on the whole key, so only facts that can drop a line of the
    batch reach the grouping, not the whole fact table. The key side is the
    batch's own keys; adaptive execution broadcasts it when it is small at run time.
    """
    lo, hi, nulls = candidates.agg(
        F.min("DateKey"), F.max("DateKey"), F.max(F.col("DateKey").isNull().cast("int"))
    ).first()
    if lo is None and not nulls:
        return existing_facts.limit(0)
    cond = F.col("DateKey").between(lo, hi) if lo is not None else F.lit(False)
    if nulls:
        cond = cond | F.col("DateKey").isNull()
    near = existing_facts.where(cond)
    keys = candidates.select(*(F.col(k).alias(k) for k in MATCH_KEY))
    return near.join(keys, null_safe_condition(near, keys, MATCH_KEY), "left_semi")


def number_facts(classified: DataFrame, start: int = 1, line_order: str = "RowID") -> DataFrame:
    """Facts of the batch with ``SalesKey`` start, start+1, ... in load order
    (file order, then ``line_order``)."""
    facts = classified.where(F.col("Fate") == FACT)
    return dense_index(facts, ["LoadOrder", line_order], "SalesKey", start=start)


def fact_rows(numbered: DataFrame, categories: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolve the category key and the holiday flag of numbered facts.

    The calendar has one row per day between fixed bounds and is broadcast; the
    category dimension is broadcast after a size check.
    """
    cats = categories.select("CategoryKey", "Category", "SubCategory")
    days = F.broadcast(calendar.select("DateKey", F.col("IsHoliday").alias("_holiday")))
    return (
        numbered.join(cats, ["Category", "SubCategory"])
        .join(days, "DateKey", "left")
        .withColumn("IsHoliday", F.coalesce(F.col("_holiday"), F.lit(False)))
        .select(*FACT_COLUMNS, *keep)
    )


def replayed_lines(classified: DataFrame, all_facts: DataFrame) -> DataFrame:
    """Lines skipped because an earlier file already stored their key, with the
    smallest SalesKey among the matching facts."""
    replays = classified.where(F.col("Fate") == REPLAYED)
    # Few facts have a replay: only they are grouped.
    hashes = replays.select(key_hash(MATCH_KEY).alias("hash"))
    facts = marked(all_facts.select(*MATCH_KEY, "SalesKey"), MATCH_KEY, hashes, "_replayed").where("_replayed")
    firsts = facts.groupBy(*MATCH_KEY).agg(F.min("SalesKey").alias("FirstSalesKey"))
    renamed = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in MATCH_KEY], "FirstSalesKey")
    cond = None
    for k in MATCH_KEY:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = term if cond is None else cond & term
    return (
        replays.join(renamed, cond, "left")
        .select("SourceFile", "RowID", "OrderID", "DateKey", "Sales", "CustomerID", "FirstSalesKey")
    )


def load_audit(files: DataFrame, rejected: DataFrame, lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per-file run log: status and what became of each line.

    ``LinesRead = FactsAdded + LinesReplayed + LinesNoCategory`` for loaded
    files; rejected files report only the lines they hold.
    """
    read = lines.groupBy(F.col("source_file").alias("SourceFile")).agg(F.count(F.lit(1)).alias("LinesRead"))
    fates = classified.groupBy("SourceFile").agg(
        F.count(F.when(F.col("Fate") == FACT, 1)).alias("FactsAdded"),
        F.count(F.when(F.col("Fate") == REPLAYED, 1)).alias("LinesReplayed"),
        F.count(F.when(F.col("Fate") == NO_CATEGORY, 1)).alias("LinesNoCategory"),
        F.count(F.when((F.col("Fate") == FACT) & F.col("DateKey").isNull(), 1)).alias("NullDateKeys"),
    )
    bad = rejected.select("SourceFile", F.lit(True).alias("_rejected"))
    out = (
        files.join(read, "SourceFile", "left")
        .join(fates, "SourceFile", "left")
        .join(bad, "SourceFile", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        F.col("SourceFile").alias("FileName"),
        F.col("LoadOrder").cast("int"),
        F.when(F.col("_rejected"), F.lit("rejected")).otherwise(F.lit("loaded")).alias("Status"),
        F.coalesce(F.col("LinesRead"), zero).cast("long").alias("LinesRead"),
        *[
            F.when(F.col("_rejected"), zero).otherwise(F.coalesce(F.col(c), zero)).cast("long").alias(c)
            for c in ["FactsAdded", "LinesReplayed", "LinesNoCategory", "NullDateKeys"]
        ],
    )


@dataclass
class LoadPlan:
    """Every table a load of one batch of files produces, as lazy DataFrames."""

    files: DataFrame
    violations: DataFrame
    rejected: DataFrame
    staged: DataFrame
    classified: DataFrame
    new_categories: DataFrame
    categories: DataFrame
    new_facts: DataFrame
    audit: DataFrame

    def replays(self, all_facts: DataFrame) -> DataFrame:
        return replayed_lines(self.classified, all_facts)


def plan_batch(
    lines: DataFrame,
    files: DataFrame,
    calendar: DataFrame,
    calendar_start: str,
    calendar_end: str,
    existing_categories: DataFrame | None = None,
    existing_facts: DataFrame | None = None,
    next_key: int | None = None,
    numbered: bool = True,
    line_order: str | None = None,
) -> LoadPlan:
    """Plan the load of the given files (``SourceFile, LoadOrder``) into the warehouse.

    ``lines`` are the raw lines of (at least) those files; ``calendar`` is the
    flagged calendar. Existing categories and facts come from earlier runs.
    The text of the lines is checked and typed in one pass and the result stored, since the
    search for repeated keys, categories, facts, replays and the audit all read it.
    ``next_key`` is the first free SalesKey when the caller
    knows it; otherwise the stored facts are scanned for their largest key.
    Summaries and reports need no SalesKey: without ``numbered`` it stays null,
    which saves the facts a sort and a stored copy. ``line_order`` is a column of
    ``lines`` that orders a file's facts instead of their row numbers.
    """
    from tillroll.operators.dimensions import new_categories as add_categories
    from tillroll.operators.staging import stage_lines
    from tillroll.operators.validation import listed_violations, rejected_files, violations

    batch_files = files.select("SourceFile", "LoadOrder")
    names = batch_files.select(F.col("SourceFile").alias("source_file"))
    batch_lines = lines.join(names, "source_file", "left_semi")
    keep = (line_order,) if line_order else ()
    problems = violations(lines.columns, calendar_start, calendar_end).alias("Violations")
    typed = stored(stage_lines(batch_lines, (*keep, problems)).select(*FACT_SOURCE, *keep, "Violations"), "typed-lines")
    found = listed_violations(typed)
    rejected = cut_lineage(rejected_files(found))
    staged = order_staged(typed.drop("Violations").join(rejected, "SourceFile", "left_anti"), batch_files)
    classified = classify_lines(staged, existing_facts)
    added = add_categories(staged.select("Category", "SubCategory", "LoadOrder"), existing_categories)
    added = cut_lineage(added)
    categories = added if existing_categories is None else existing_categories.unionByName(added)
    start = 1
    if not numbered:
        pass
    elif next_key is not None:
        start = next_key
    elif existing_facts is not None:
        top = existing_facts.agg(F.max("SalesKey")).first()[0]
        start = (top or 0) + 1
    if numbered:
        facts = number_facts(classified, start, line_order or "RowID")
    else:
        facts = classified.where(F.col("Fate") == FACT).withColumn("SalesKey", F.lit(None).cast("long"))
    new_facts = fact_rows(facts, categories, calendar, keep=("SourceFile", "LoadOrder", "RowID"))
    audit = load_audit(batch_files, rejected, batch_lines, classified)
    return LoadPlan(
        files=batch_files,
        violations=found,
        rejected=rejected,
        staged=staged,
        classified=classified,
        new_categories=added,
        categories=categories,
        new_facts=new_facts,
        audit=audit,
    )


__all__ = ["LoadPlan", "MATCH_KEY", "classify_lines", "facts_sharing_keys", "plan_batch", "null_safe_condition"]
