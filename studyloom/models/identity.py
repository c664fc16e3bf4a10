"""Entity resolution for investigator names across all source systems."""

from __future__ import annotations

import unicodedata

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    crc32,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    log,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from studyloom.feeds import catalog, irb, protocols
from studyloom.models.fitting import fit_and_reload, publish_quality
from studyloom.operators.graph import connected_components
from studyloom.operators.relational import latest_per_key, lookup_join, union_all
from studyloom.operators.sequences import with_previous
from studyloom.operators.staging import stage
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

# Map accented Latin letters to base letters. Letters with a stroke have no decomposition, so they are listed explicitly.
_BASE_LETTERS = {
    **{
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xE0, 0x180))
        if letter.islower()
    },
    **{"ø": "o", "đ": "d", "ł": "l"},
}


def investigator_identity_resolution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve every name spelling in every source to a person, identified by their most frequent full name.

    Spellings that differ only in case, accents, punctuation or middle names normalize to the same name. Similar names
    are matched by a logistic regression trained on pairs labelled by e-mail address, with shared addresses
    down-weighted. Identical names with different addresses or middle initials are treated as different people. A
    spelling with neither, or with only a first initial, is assigned to a person only if the match is unambiguous.
    ``matched_by`` records the match type, and the result is published as ``investigator_identities``.
    """
    run = Run(spark, source, settings)
    spellings = stage(_aggregate_spellings(run))
    is_full_name = length("given") > 1
    email_trust = _compute_email_trust(spellings.filter(is_full_name))
    names = stage(
        lookup_join(
            _aggregate_names(spellings.filter(is_full_name)), email_trust, "email"
        )
    )
    links = _link_best_matches(run, _candidate_pairs(names))
    members = names.join(
        connected_components(links).withColumnRenamed("node", "name"), "name", "left"
    )
    members = members.withColumn("component", coalesce("component", "name"))
    canonical = members.groupBy("component").agg(
        max_by("name", struct("mentions", "name")).alias("usual_name")
    )
    name_mapping = lookup_join(members, canonical, "component").select(
        "name", "usual_name"
    )
    enriched = stage(
        lookup_join(
            lookup_join(spellings.filter(is_full_name), name_mapping, "name"),
            email_trust,
            "email",
        )
    )
    resolved = stage(_disambiguate_names(enriched))

    is_ambiguous = (F.min("person") != F.max("person")) | bool_or("ambiguous")
    initial_lookup = resolved.groupBy(_abbreviated_name().alias("name")).agg(
        F.min("person").alias("person"), is_ambiguous.alias("ambiguous")
    )
    matched_by = (
        when(isnull("person"), "unmatched")
        .when(col("ambiguous"), "ambiguous")
        .when(~is_full_name, "initial")
        .when(col("usual_name") == col("name"), "same_name")
        .otherwise("near_name")
    )
    identities = union_all(
        [resolved, lookup_join(spellings.filter(~is_full_name), initial_lookup, "name")]
    ).select(
        "source",
        "spelling",
        "mentions",
        when(isnull("person") | col("ambiguous"), col("name"))
        .otherwise(col("person"))
        .alias("person"),
        matched_by.alias("matched_by"),
    )
    return run.warehouse.publish("investigator_identities", identities)


def _disambiguate_names(spellings: DataFrame) -> DataFrame:
    """Add ``person`` and ``ambiguous`` to spellings that have a canonical name (``usual_name``).

    A name maps to one person unless its spellings have conflicting e-mail addresses or middle initials. In that case
    each spelling is identified by its own address, falling back to the only address seen with its middle initial, then
    to the initial itself. Addresses used mostly under other names are ignored.
    """

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)).eqNullSafe(True)

    trusted_email = when(col("trust") >= 0.5, col("email"))
    keyed = spellings.withColumns(
        {
            "address": trusted_email,
            "initialled": concat("usual_name", lit(" "), "middle"),
        }
    )
    names = keyed.groupBy("usual_name").agg(
        (has_conflict("address") | has_conflict("middle")).alias("is_shared")
    )
    initials = keyed.groupBy("initialled").agg(
        F.min("address").alias("implied"), has_conflict("address").alias("unclear")
    )
    enriched = lookup_join(
        lookup_join(keyed, names, "usual_name"), initials, "initialled"
    )
    qualifier = coalesce(
        "address", when(~col("unclear"), coalesce("implied", "middle"))
    )
    qualified_name = when(
        col("is_shared"), concat("usual_name", lit(" ("), qualifier, lit(")"))
    )
    return enriched.withColumns(
        {
            "person": coalesce(qualified_name, "usual_name"),
            "ambiguous": col("is_shared") & qualifier.isNull(),
        }
    )


def _abbreviated_name() -> Column:
    return concat_ws(", ", "family", substring("given", 1, 1))


def _extract_mentions(run: Run) -> DataFrame:
    """Extract each source's names, record ids and e-mail addresses, joining name parts as "Family, Given Middle"."""

    def format_name(first: str, middle: str, last: str) -> Column:
        return concat(last, lit(", "), concat_ws(" ", first, nullif(middle, lit(""))))

    calls = protocols.get_found_calls(run.landed("protocol_details"), ["team"])
    team = protocols.explode_team_members(calls).select("protocol_number", "name.*")
    pi_name_cols = "piFirstName", "piMiddleName", "piLastName"
    irb_df = (
        irb.detail_feed([*pi_name_cols, "piEmail"])
        .usable(run.landed("irb_details"))
        .select("request_key", "doc.*")
    )
    catalog_df = catalog.BATCHES.usable(run.landed("catalog_batches")).select(
        explode("doc").alias("record")
    )
    authors = run.landed("publications").select(
        "pub_id", explode(split("authors", "; ")).alias("author")
    )
    null_email = lit(None).cast("string")
    sources = {
        "protocols": team.select(
            format_name(*protocols.NAME_PARTS), "protocol_number", null_email
        ),
        "ethics": irb_df.select(format_name(*pi_name_cols), "request_key", "piEmail"),
        "catalog": catalog_df.select(
            "record.piFullName", "record.formattedProtocolNumber", "record.piEmail"
        ),
        "reports": run.landed("project_reports").select(
            "lead_name", col("report_id").cast("string"), null_email
        ),
        "papers": authors.select("author", col("pub_id").cast("string"), null_email),
    }
    return union_all(
        df.toDF("spelling", "record", "email").withColumn("source", lit(source))
        for source, df in sources.items()
    )


def _aggregate_spellings(run: Run) -> DataFrame:
    """Return one row per source and spelling, with its record count and normalized name parts."""
    # Without a comma, trailing capitals are an author's initials; otherwise the last word is the family name.
    citation_name = regexp_replace(
        trim("spelling"), r"^([^,]+) (\p{Lu})\p{Lu}{0,2}$", "$1, $2"
    )
    family_first = regexp_replace(citation_name, r"^([^,]+) ([^, ]+)$", "$2, $1")
    normalized = translate(
        lower(family_first), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return (
        _extract_mentions(run)
        .distinct()
        .groupBy("source", "spelling")
        .agg(
            count_distinct(struct("record")).alias("mentions"),
            F.min(nullif(lower(trim("email")), lit(""))).alias("email"),
        )
        .withColumn("plain", regexp_replace(normalized, r"[^\p{L}\p{N}, ]", ""))
        .withColumns(
            {
                "family": replace(substring_index("plain", ",", 1), lit(" ")),
                "given": regexp_extract("plain", ", *([^ ,]*)", 1),
                "middle": nullif(
                    regexp_extract("plain", ", *[^ ,]+ +([^ ,])", 1), lit("")
                ),
            }
        )
        .filter("family != ''")
        .withColumn("name", concat_ws(", ", "family", "given"))
    )


def _aggregate_names(spellings: DataFrame) -> DataFrame:
    def most_frequent(column: str) -> Column:
        return F.max(when(isnotnull(column), struct("mentions", column)))[column].alias(
            column
        )

    return spellings.groupBy("name", "family", "given").agg(
        F.sum("mentions").alias("mentions"),
        size(collect_set("source")).alias("sources"),
        most_frequent("middle"),
        most_frequent("email"),
    )


def _compute_email_trust(spellings: DataFrame) -> DataFrame:
    """Compute each e-mail address's ``trust``: the fraction of its mentions that use its most frequent name.

    Trust is near 1 for a personal address and near 0 for a shared office address or a placeholder.
    """
    counts = (
        spellings.filter("email IS NOT NULL")
        .groupBy("email", "name")
        .agg(F.sum("mentions").alias("mentions"))
    )
    return counts.groupBy("email").agg(
        (F.max("mentions") / F.sum("mentions")).alias("trust")
    )


def _candidate_pairs(names: DataFrame) -> DataFrame:
    """Generate candidate name pairs, as structs ``rare`` and ``common``.

    Names that are equal after deleting at most one character from each form a block and are paired with its most
    frequent name. Alphabetically adjacent names that share a given or family name are also paired.
    """
    name = col("name")
    name_struct = struct(
        "mentions", "name", *names.drop("mentions", "name").columns
    ).alias("one")

    def hash_deletion_variant(position: Column) -> Column:
        return xxhash64(concat(left(name, position), substr(name, position + 2)))

    blocking_keys = array_distinct(
        transform(sequence(lit(0), length(name)), hash_deletion_variant)
    )
    variants = names.select(explode(blocking_keys).alias("form"), name_struct)
    shared_keys = variants.groupBy("form").count().filter("count > 1").select("form")
    blocks = stage(lookup_join(variants, shared_keys, "form", "left_semi"))
    typo_pairs = lookup_join(
        blocks, blocks.groupBy("form").agg(F.max("one").alias("other")), "form", "inner"
    )
    name_parts = names.select(
        explode(array("given", "family")).alias("part"), name, name_struct
    )
    adjacent_pairs = with_previous(name_parts, "part", ["name"], "one", "other")
    ordered_pair = least("one", "other").alias("rare"), greatest("one", "other").alias(
        "common"
    )
    return (
        union_all([typo_pairs, adjacent_pairs])
        .filter("one.name != other.name")
        .select(*ordered_pair)
        .distinct()
    )


def _link_best_matches(run: Run, pairs: DataFrame) -> DataFrame:
    """Link each name to the more frequent name it is most likely a misspelling of, if any."""
    features = [
        levenshtein("rare.family", "common.family"),
        levenshtein("rare.given", "common.given"),
        F.abs(length("rare.name") - length("common.name")),
        (col("rare.middle") != col("common.middle")).eqNullSafe(True),
        log("rare.mentions"),
        log("common.mentions"),
        col("rare.sources"),
    ]
    is_single_edit = levenshtein("rare.name", "common.name") == 1
    pairs = stage(
        pairs.select(
            col("rare.name").alias("name"),
            col("common.name").alias("partner"),
            array(*[feature.cast("double") for feature in features]).alias("signals"),
            (col("rare.email") == col("common.email")).cast("double").alias("label"),
            least("rare.trust", "common.trust").alias("trust"),
            (is_single_edit & (col("rare.mentions") * 2 <= col("common.mentions")))
            .cast("double")
            .alias("rule"),
            (crc32(col("common.name").cast("binary")) < 2**32 // 5).alias("held_out"),
        )
    ).withColumn("features", array_to_vector(col("signals")))

    # The heuristic rule is the baseline, and the fallback when the training labels do not include both classes.
    probability = baseline = col("rule")
    training = pairs.filter("label IS NOT NULL AND NOT held_out")
    if training.select("label").distinct().count() == 2:
        model_name = "investigator_identity_model"
        regression = LogisticRegression(regParam=1e-4, tol=1e-4, weightCol="trust")
        pairs = fit_and_reload(run, model_name, regression, training).transform(pairs)
        probability = vector_to_array(col("probability"))[1]
        accuracies = [
            avg((prediction == col("label")).cast("int"))
            for prediction in (col("prediction"), baseline)
        ]
        publish_quality(
            run,
            model_name,
            pairs.filter("label IS NOT NULL AND held_out"),
            "pair_accuracy",
            *accuracies,
        )
    blended = col("trust") * col("label") + (1 - col("trust")) * probability
    matches = pairs.select(
        "name", "partner", coalesce(blended, probability).alias("chance")
    ).filter("chance > 0.5")
    return latest_per_key(matches, ["name"], ["chance", "partner"]).drop("chance")
