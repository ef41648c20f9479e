"""Curation: load, de-duplicate, screen, cite, allocate ids and merge new records.

The flow mirrors how a curator grows the evidence table from harvested papers:
harvest files -> one row per paper -> drop known PMIDs -> topic screen -> field
extraction -> false-positive filter and material refinement -> study ids that never
collide -> append. Everything is a lazy plan; the shuffles are on PMID and study id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.functions import packs as P
from litmine.functions import rules as R
from litmine.operators import extract as X
from litmine.operators.ordering import best_per_group, sequence_within
from litmine.session import materialize

BATCH_PRIORITY = {"found": 1, "enriched": 2, "additional": 3}
MAX_SUFFIX_LETTERS = 12  # more suffixes than a long can count rows


def distinct_papers(papers: DataFrame) -> DataFrame:
    """Rows equal in ``pos`` are copies of one harvested object: keep one."""
    return papers.dropDuplicates(["pos"])


def _blank_to_null(name: str) -> Column:
    return F.nullif(X.utrim(F.col(name)), F.lit(""))


def load_papers(papers: DataFrame) -> DataFrame:
    """Clean identifiers, parse the year and tag each row with its file priority."""
    prio = F.create_map(*[x for k, v in BATCH_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    year = X.utrim(F.col("year"))
    return distinct_papers(papers).select(
        "pos",
        _blank_to_null("pmid").alias("pmid"),
        _blank_to_null("pmcid").alias("pmcid"),
        _blank_to_null("doi").alias("doi"),
        R.extract(year, r"^([0-9]{4})(?![0-9])").try_cast("int").alias("year"),
        "authors", "title", "abstract", "batch",
        F.element_at(prio, F.col("batch")).cast("int").alias("priority"),
        "retrieved_at",
    )


def trimmed_pmid(c: Column) -> Column:
    return F.nullif(X.utrim(c), F.lit(""))


def dedupe_papers(papers: DataFrame, batches=("found", "enriched")) -> DataFrame:
    """One row per PMID: the enriched file wins over found, and the later object (largest
    ``pos``) wins within a file. Returns (pmid, pos)."""
    prio = F.when(F.col("batch") == "enriched", 2).otherwise(1)
    df = (papers.filter(F.col("batch").isin(*batches))
          .select(trimmed_pmid(F.col("pmid")).alias("pmid"), "pos", prio.alias("prio"))
          .filter(F.col("pmid").isNotNull()))
    return best_per_group(df, ["pmid"], [F.col("prio"), F.col("pos")], ["pos"])


def dedupe_added_batch(papers: DataFrame, batch: str = "additional") -> DataFrame:
    """One row per PMID of an added batch, the first occurrence (smallest pos) winning."""
    return (papers.filter(F.col("batch") == batch)
            .select(trimmed_pmid(F.col("pmid")).alias("pmid"), "pos")
            .filter(F.col("pmid").isNotNull())
            .groupBy("pmid").agg(F.min("pos").alias("pos")))


def known_pmids(records: DataFrame) -> DataFrame:
    """Distinct trimmed PMIDs of the evidence table (marker values are plain strings)."""
    return (records.select(X.utrim(F.col("pmid")).alias("pmid"))
            .filter(F.col("pmid").isNotNull()).distinct())


def exclude_known(papers: DataFrame, records: DataFrame) -> DataFrame:
    """Papers whose trimmed PMID is non-empty and not already in the table."""
    df = distinct_papers(papers).withColumn("pmid", trimmed_pmid(F.col("pmid")))
    return (df.filter(F.col("pmid").isNotNull())
            .join(known_pmids(records), "pmid", "left_anti"))


def relevant(text: Column) -> Column:
    """Both a pregnancy topic and a nanomaterial are mentioned (case ignored)."""
    return R.matches(text, P.PREGNANCY_TOPIC) & R.matches(text, P.NANO_TOPIC)


def screen_relevant(papers: DataFrame) -> DataFrame:
    df = X.with_paper_text(distinct_papers(papers))
    return df.filter(relevant(F.col("text"))).drop("text", "text_cased")


def incidental_flags(papers: DataFrame) -> DataFrame:
    """Mention count, title flag and the kept verdict of the incidental-mention filter."""
    df = X.with_paper_text(distinct_papers(papers))
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    t = F.col("text")
    mentions = F.regexp_count(t, F.lit(R.rx(P.MENTION))).cast("int")
    in_title = R.matches(title, P.MENTION)
    dropped = ~in_title & (
        ((mentions <= 2) & R.matches(t, P.TRACKING_METHOD))
        | (R.matches(title, P.VESICLE_TITLE) & (mentions <= 3))
        | (mentions <= 1))
    return df.select("*", mentions.alias("mentions"), in_title.alias("in_title"),
                     (~dropped).alias("kept")).drop("text", "text_cased")


def citations(papers: DataFrame) -> DataFrame:
    """(pos, study_id, confidence, notes) per distinct paper."""
    c = X.derive_citation(F.col("authors"), F.col("year"), F.col("pmid"), F.col("pmcid"),
                          F.col("title"))
    return distinct_papers(papers).select("pos", c["study_id"].alias("study_id"),
                                          c["confidence"].alias("confidence"),
                                          c["notes"].alias("notes"))


def suffix_letters(n: Column, max_letters: int = MAX_SUFFIX_LETTERS) -> Column:
    """The n-th string (n >= 0) in length-then-alphabetical order over a..z.

    n = 0..25 give a..z, 26 gives aa, 27 ab, and so on; a repeated id gets suffix(k)
    for its k-th repeat, so b..z come first and then aa, ab, ...
    """
    expr = None
    start = 0
    for length in range(1, max_letters + 1):
        span = 26 ** length
        offset = n - F.lit(start)
        letters = [F.char((F.floor(offset / F.lit(26 ** (length - 1 - i))) % 26 + 97).cast("long"))
                   for i in range(length)]
        word = F.concat(*letters)
        cond = n < F.lit(start + span)
        expr = F.when(cond, word) if expr is None else expr.when(cond, word)
        start += span
    return expr


def suffix_rank(word: Column) -> Column:
    """Inverse of :func:`suffix_letters` for a lower-case word of any length up to the limit."""
    letters = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.ascii(F.substring(word, i, F.lit(1))))
    return F.aggregate(letters, F.lit(0).cast("long"), lambda rank, code: rank * 26 + code - 96) - 1


def suffix_ids(rows: DataFrame, id_col: str = "study_id",
               order: list[Column] | None = None) -> DataFrame:
    """Make ids unique: the n-th row of an id (n >= 2, in ``order``) gets suffix(n - 1)."""
    order = order or [F.col("year").desc_nulls_last(), F.col("pos").asc()]
    seq = sequence_within(rows, [id_col], order, out="_n")
    return seq.withColumn(
        id_col,
        F.when(F.col("_n") == 1, F.col(id_col)).otherwise(
            F.concat(F.col(id_col), suffix_letters(F.col("_n") - 1)))).drop("_n")


def used_slots(used_ids: DataFrame, bases: DataFrame,
               max_letters: int = MAX_SUFFIX_LETTERS) -> DataFrame:
    """Each used id read as (base, slot): itself as slot 0 and, when it ends in lower-case
    letters, every split into a base of ``bases`` plus a suffix slot >= 1."""
    tail = F.regexp_extract(F.col("id"), r"([a-z]*)$", 1)
    parts = [F.struct(F.col("id").alias("base"), F.lit(0).cast("long").alias("slot"))]
    for k in range(1, max_letters + 1):
        word = F.substring(F.col("id"), -k, k)
        ok = (F.length(tail) >= k) & (F.length(F.col("id")) > k) & ~((k == 1) & (word == "a"))
        parts.append(F.when(ok, F.struct(
            F.expr(f"substring(id, 1, length(id) - {k})").alias("base"),
            suffix_rank(word).alias("slot"))))
    exploded = used_ids.select(F.explode(F.array_compact(F.array(*parts))).alias("s"))
    return (exploded.select("s.base", "s.slot")
            .join(bases, "base", "left_semi").distinct())


def allocate_ids(new_rows: DataFrame, used_ids: DataFrame, base_col: str = "study_id",
                 order_col: str = "pos") -> DataFrame:
    """Give the k-th new row of a base (in ``order_col`` order) the k-th free slot.

    Slots are base, base+b, ..., base+z, base+aa, ... A slot is free when no used id
    equals it. With used slots u_1 < u_2 < ... of a base, the k-th free slot is
    (k - 1) + #{i : u_i - (i - 1) <= k - 1}, found with one running count over the
    union of both sides, so no base needs a candidate list or a single task.
    """
    new = sequence_within(new_rows.withColumnRenamed(base_col, "base"), ["base"],
                          [F.col(order_col).asc()], out="_k")
    bases = new.select("base").distinct()
    # The slot decoding is a large expression and the numbering reads its input twice,
    # so the used slots of the wanted bases are written once.
    used = materialize(used_slots(
        used_ids.select(F.col(used_ids.columns[0]).alias("id")).distinct(), bases))
    used = sequence_within(used, ["base"], [F.col("slot").asc()], out="_i")
    events = (
        used.select("base", (F.col("slot") - (F.col("_i") - 1)).alias("_key"),
                    F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_row"),
                    F.lit(1).cast("long").alias("_used"))
        .unionByName(new.select("base", (F.col("_k") - 1).alias("_key"),
                                F.lit(1).alias("_kind"), F.col(order_col).alias("_row"),
                                F.lit(0).cast("long").alias("_used")))
    )
    counted = _running_used(events)
    slots = counted.filter(F.col("_kind") == 1).select(
        F.col("_row").alias(order_col), (F.col("_key") + F.col("_c")).alias("_slot"))
    out = new.join(slots, order_col).withColumn(
        base_col, F.when(F.col("_slot") == 0, F.col("base")).otherwise(
            F.concat(F.col("base"), suffix_letters(F.col("_slot")))))
    return out.drop("base", "_k", "_slot")


def _running_used(events: DataFrame) -> DataFrame:
    from litmine.operators.ordering import running_totals
    return running_totals(events, ["base"],
                          [F.col("_key").asc(), F.col("_kind").asc(), F.col("_row").asc_nulls_first()],
                          {"_c": F.col("_used")})


def used_study_ids(records: DataFrame) -> DataFrame:
    return (records.select(X.utrim(F.col("study_id")).alias("study_id"))
            .filter(F.col("study_id").isNotNull()).distinct())


def new_paper_candidates(papers: DataFrame, records: DataFrame) -> DataFrame:
    """Papers of the found/enriched harvest worth adding: one per PMID, not yet in the
    table, on topic and not an incidental mention. Keeps all paper columns."""
    dp = distinct_papers(papers)
    kept = dedupe_papers(dp).select("pos")
    df = (dp.join(kept, "pos", "left_semi")
          .join(exclude_known(dp, records).select("pos"), "pos", "left_semi"))
    df = X.with_paper_text(df).filter(relevant(F.col("text"))).drop("text", "text_cased")
    flags = incidental_flags(df).filter("kept").select("pos")
    return materialize(df.join(flags, "pos", "left_semi"))


def allocated_study_ids(papers: DataFrame, records: DataFrame) -> DataFrame:
    """(pos, study_id) for each new paper, allocated against the table's used ids."""
    cand = new_paper_candidates(papers, records)
    cites = citations(cand).select("pos", "study_id")
    return allocate_ids(cites, used_study_ids(records)).select("pos", "study_id")


def as_raw_records(rows: DataFrame) -> DataFrame:
    """Raw record layout (ord + 41 text fields); absent fields become ``not_mentioned``."""
    cols = [F.col(c) if c in rows.columns else F.lit(S.NOT_MENTIONED).alias(c)
            for c in S.RECORD_FIELDS]
    return rows.select(F.col("ord").cast("long"), *[c.cast("string") for c in cols])


def _with_trimmed_pmid(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pmid", F.coalesce(trimmed_pmid(F.col("pmid")),
                                              F.lit(S.NOT_MENTIONED)))


def append_records(records: DataFrame, new_rows: DataFrame) -> DataFrame:
    """UNION ALL in the table's column order; new rows get ords above the table's
    maximum, in ``pos`` order."""
    return as_raw_records(records).unionByName(numbered_records(records, new_rows))


def numbered_records(records: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows in the table's layout, with ords above its maximum in ``pos`` order."""
    max_ord = records.agg(F.coalesce(F.max("ord"), F.lit(-1)).alias("m")).scalar()
    numbered = sequence_within(new_rows, [], [F.col("pos").asc()], out="_n")
    numbered = numbered.withColumn("ord", max_ord + F.col("_n"))
    return as_raw_records(numbered)


def left_join_known(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """A left join in which rows without a key, however many, don't meet in one task."""
    known = rows.where(F.col(key).isNotNull()).join(table, key, "left")
    return known.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def refine_materials(rows: DataFrame, papers: DataFrame) -> DataFrame:
    """Apply the further material rules to rows left unspecified or missing, from the
    paper's own text (joined on ``pos``)."""
    text = X.with_paper_text(papers.select("pos", "title", "abstract")).select("pos", "text")
    df = left_join_known(rows, text, "pos")
    mat = X.refine_material(F.coalesce(F.col("text"), F.lit("")), F.col("core_material"),
                            F.col("material_class"))
    return (df.withColumn("_m", mat)
            .withColumn("core_material", F.col("_m.core_material"))
            .withColumn("material_class", F.col("_m.material_class"))
            .drop("_m", "text"))


def harvest_new_records(papers: DataFrame, records: DataFrame) -> DataFrame:
    """New 41-field records for harvested papers not yet in the table: one per PMID, on
    topic, with study ids made unique within the batch (year descending, then pos)."""
    dp = distinct_papers(papers)
    kept = dedupe_papers(dp).select("pos")
    df = dp.join(kept, "pos", "left_semi").join(
        exclude_known(dp, records).select("pos"), "pos", "left_semi")
    df = X.with_paper_text(df).filter(relevant(F.col("text"))).drop("text", "text_cased")
    # Extracted once and written: the range sampling of the numbering reads its input too.
    rows = materialize(X.extract_records(df))
    years = load_papers(df).select("pos", F.col("year").alias("_year"))
    rows = rows.join(years, "pos")
    rows = suffix_ids(rows, "study_id", [F.col("_year").desc_nulls_last(), F.col("pos").asc()])
    return rows.drop("_year")


def clean_merge_records(papers: DataFrame, records: DataFrame) -> DataFrame:
    """The table with the records of :func:`clean_new_records` appended."""
    return append_records(records, clean_new_records(papers, records))


def clean_new_records(papers: DataFrame, records: DataFrame) -> DataFrame:
    """Records of papers new to the table: incidental mentions dropped, unspecified
    materials refined and free study ids allocated from each base."""
    cand = new_paper_candidates(papers, records)
    # Extracted once and written: id allocation and the append both read these rows.
    rows = materialize(refine_materials(X.extract_records(cand), cand))
    ids = allocate_ids(rows.select("pos", "study_id"), used_study_ids(records))
    rows = rows.drop("study_id").join(ids.select("pos", "study_id"), "pos")
    return _with_trimmed_pmid(rows)


def append_paper_batch(papers: DataFrame, records: DataFrame,
                       batch: str = "additional") -> DataFrame:
    """Idempotent incremental load of an added batch with the brief pack: first
    occurrence per PMID, known PMIDs skipped, ids allocated, rows appended."""
    dp = distinct_papers(papers)
    first = dedupe_added_batch(dp, batch).select("pos")
    df = dp.join(first, "pos", "left_semi").join(
        exclude_known(dp, records).select("pos"), "pos", "left_semi")
    # Extracted once and written: id allocation and the append both read these rows.
    rows = materialize(X.extract_records_brief(df))
    ids = allocate_ids(rows.select("pos", "study_id"), used_study_ids(records))
    rows = rows.drop("study_id").join(ids.select("pos", "study_id"), "pos")
    return append_records(records, _with_trimmed_pmid(rows))
