"""Estimate the probability that two registrations belong to the same patient.

The model is trained on pairs reviewed by records clerks, using features from names, birth dates,
identifiers and visits. It can score pairs that an exact match on name and MRN gets wrong: mistyped
names, patients with the same name and no MRN, or two patients who were assigned the same MRN.
"""

import unicodedata
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_size,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    dayofmonth,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    log,
    max_by,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from labcohort.functions.text import trim_to_null
from labcohort.models.holdout import TEST, TRAIN, training_rows
from labcohort.models.logistic import LogisticModel, fit_logistic
from labcohort.operators.joins import (
    deduplicate_before_shuffle,
    natural_join,
    null_safe_join,
)
from labcohort.plans.aliases import MRN, is_placeholder_mrn
from labcohort.sources.lab import Lab
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import Source
from labcohort.storage.scratch import resolve_output_folder, stage
from labcohort.study import DEFAULT_STUDY, Study

PAIR_KEYS = ("person_id_a", "person_id_b")
EVIDENCE_COLUMNS = (
    "name_similarity",
    "name_edits",
    "namesakes",
    "name_commonness",
    "birth_edits",
    "mrn_overlap",
    "alias_overlap",
    "unit_overlap",
    "facility_overlap",
    "day_overlap",
)

# Placeholder entered at registration when the birth date is unknown.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)
# Blocks with more members than this need a secondary blocking key to generate candidate pairs.
COMMON_BLOCK_THRESHOLD = 100

_SIGNATURE_FIELDS = ("mrn", "alias", "unit", "facility", "day")
_SIGNATURE_SIZE = 8
_NUM_FOLDS = 5
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def duplicate_person_scoring(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    output: str | None = None,
) -> DataFrame:
    """Fit the model, save it to ``output``, and return scored pairs with their evidence columns.

    ``label`` is the latest review decision for the pair, or null. A fifth of the labelled pairs
    are held out with ``split`` set to ``test``. Labelled pairs are scored even if blocking does not
    generate them; ``candidate`` indicates whether it does.
    """
    lab = Lab(spark, source, study)
    profiles = stage(build_person_profiles(lab))
    candidates = generate_candidate_pairs(profiles, get_valid_aliases(lab)).withColumn(
        "candidate", lit(True)
    )
    pairs = candidates.join(get_reviewed_pairs(lab), list(PAIR_KEYS), "full").fillna(
        {"candidate": False}
    )
    is_test = pmod(xxhash64(PAIR_KEYS[0]), lit(_NUM_FOLDS)) == 0
    split = when(isnotnull("label"), when(is_test, TEST).otherwise(TRAIN))
    columns = [*PAIR_KEYS, *EVIDENCE_COLUMNS, "candidate", "split", "label"]
    compared = _compare_profiles(pairs, profiles).withColumn("split", split)
    examples = _add_features(stage(compared.select(*columns)))
    model = fit_logistic(training_rows(examples))
    model.save(resolve_output_folder(spark, output, "duplicate_person_model"))
    return model.transform(examples).select(*columns, "probability")


def score_pairs(lab: Lab, pairs: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's ``probability`` to pairs of ``person_id_a`` and ``person_id_b``."""
    compared = _add_features(
        _compare_profiles(pairs, stage(build_person_profiles(lab)))
    )
    scored = LogisticModel.load(model_path).transform(compared)
    return scored.select(*pairs.columns, "probability")


def normalize_name(name: str) -> Column:
    """Uppercase a name and strip accents, extra whitespace and punctuation other than commas."""
    uppercased = upper(translate(name, _ACCENTED, _UNACCENTED))
    stripped = regexp_replace(uppercased, r"[\p{M}']", "")
    return trim_to_null(regexp_replace(stripped, r"[^\p{L},]+", " "))


def generate_candidate_pairs(
    profiles: DataFrame, aliases: DataFrame, common_from: int = COMMON_BLOCK_THRESHOLD
) -> DataFrame:
    """Return every pair of registrations that share a blocking key.

    A blocking key is a name with up to one character deleted, an identifier, or a birth date with
    the family or given name. Blocks with more than ``common_from`` members, such as a placeholder
    name, are weak evidence on their own. They are sub-blocked by birth date and, separately, by the
    date and unit of the first visit. All pairs within the resulting blocks are generated, and a
    block that is still large is distributed across many tasks.
    """
    name = col("name")
    birth_key = _swap_invariant_date_key("birth_date")
    name_variants = transform(
        sequence(lit(1), length(name) + 1), lambda pos: overlay(name, lit(""), pos, 1)
    )
    birth_name_keys = [
        concat(birth_key, substring_index(name, ",", index)) for index in (1, -1)
    ]
    block_keys = array_compact(array_union(name_variants, array(*birth_name_keys)))
    alias_blocks = aliases.select(
        "person_id", concat_ws(":", "alias_type", "alias_value")
    ).distinct()
    members = profiles.select("person_id", explode(block_keys).alias("block")).union(
        alias_blocks
    )
    members = members.withColumn("block", xxhash64("block"))
    shared_blocks = members.groupBy("block").count().filter(col("count") > 1)
    members = stage(null_safe_join(members, shared_blocks, ["block"]))

    secondary_keys = array_compact(array(birth_key, col("first_visit").cast("string")))
    is_common = col("count") > common_from
    sub_blocks = (
        members.filter(is_common)
        .join(
            profiles.select("person_id", explode(secondary_keys).alias("key")),
            "person_id",
        )
        .select("person_id", xxhash64("block", "key"))
    )
    members = stage(
        members.filter(~is_common).select("person_id", "block").union(sub_blocks)
    )
    pairs = natural_join(
        *(members.withColumnRenamed("person_id", key) for key in PAIR_KEYS)
    )
    return (
        pairs.filter(col(PAIR_KEYS[0]) < col(PAIR_KEYS[1]))
        .select(*PAIR_KEYS)
        .distinct()
    )


def get_reviewed_pairs(lab: Lab) -> DataFrame:
    """Return clerk-reviewed pairs, labelled by whether the latest verdict is ``same``."""
    person_id = col("person_id")
    other_id = col("other_person_id")
    latest_label = max_by(
        col("verdict") == "same", struct("reviewed_dt_tm", "review_id")
    )
    return (
        lab.table(
            "person_pair_review",
            col("verdict").isin("same", "different") & (person_id != other_id),
        )
        .groupBy(least(person_id, other_id), greatest(person_id, other_id))
        .agg(latest_label)
        .toDF(*PAIR_KEYS, "label")
    )


def get_valid_aliases(lab: Lab) -> DataFrame:
    """Return the alias rows whose value is not a placeholder."""
    return lab.table("alias_history").filter(~is_placeholder_mrn("alias_value"))


def build_person_profiles(lab: Lab) -> DataFrame:
    """Build one fixed-size row per person, regardless of their number of visits or aliases."""
    is_mrn = col("alias_type") == MRN
    alias_value = col("alias_value")
    aliases = (
        get_valid_aliases(lab)
        .withColumns(
            {"mrn": when(is_mrn, alias_value), "alias": when(~is_mrn, alias_value)}
        )
        .groupBy("person_id")
        .agg(
            _minhash_signature("mrn").alias("mrn"),
            _minhash_signature("alias").alias("alias"),
        )
    )
    births = lab.table("person_birth", col("birth_date") != UNKNOWN_BIRTH_DATE)
    charges = lab.charges().select(
        "patient_id", "encntr_id", "patient_fac_cd", RECEIPT_DATE
    )
    visit = when(isnotnull(RECEIPT_DATE), struct(RECEIPT_DATE, "unit_cd"))
    visits = (
        deduplicate_before_shuffle(charges, lab.units())
        .join(lab.units(), "encntr_id", "left")
        .groupBy(col("patient_id").alias("person_id"))
        .agg(
            _minhash_signature("unit_cd").alias("unit"),
            _minhash_signature("patient_fac_cd").alias("facility"),
            _minhash_signature(RECEIPT_DATE).alias("day"),
            F.min(visit).alias("first_visit"),
        )
    )
    profiles = _names(lab)
    for details in (births, aliases, visits):
        profiles = profiles.join(details, "person_id", "left")
    return profiles


def _swap_invariant_date_key(day: str) -> Column:
    """Return a string key for a date that is unchanged if day and month are swapped."""
    month = F.month(day)
    day_of_month = dayofmonth(day)
    key = (
        year(day) * 10_000
        + least(month, day_of_month) * 100
        + greatest(month, day_of_month)
    )
    return key.cast("string")


def _names(lab: Lab) -> DataFrame:
    """Return each person's normalized name, its frequency (``bearers``) and name part frequencies.

    A match on a rare name is stronger evidence than one on a common name. Parts are counted over
    distinct names, so a patient's own duplicate registrations do not make their name look common.
    """
    name = normalize_name("name_full_formatted").alias("name")
    persons = stage(lab.table("person").select("person_id", name))
    family, given = (substring_index("name", ",", index) for index in (1, -1))
    parts = {"family": family, "given": given}
    names = persons.groupBy("name").agg(count("*").alias("bearers")).withColumns(parts)
    name_stats = names
    for part in parts:
        part_counts = names.groupBy(part).agg(count("*").alias(f"{part}_names"))
        name_stats = null_safe_join(name_stats, part_counts, [part])
    return null_safe_join(persons, name_stats.drop(*parts), ["name"])


def _minhash_signature(column: str) -> Column:
    """Aggregate a group's values into a MinHash signature for estimating Jaccard similarity."""
    hashes = [
        when(isnotnull(column), xxhash64(column, lit(seed)))
        for seed in range(_SIGNATURE_SIZE)
    ]
    return array(*map(F.min, hashes))


def _compare_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join both profiles as structs ``a`` and ``b``, and compute the evidence columns."""
    for side in "ab":
        join_key = f"person_id_{side}"
        pairs = pairs.join(
            profiles.select(col("person_id").alias(join_key), struct("*").alias(side)),
            join_key,
        )

    def estimate_jaccard(name: str) -> Column:
        shared_hashes = array_compact(array_intersect(f"a.{name}", f"b.{name}"))
        return zeroifnull(array_size(shared_hashes)) / _SIGNATURE_SIZE

    def pair_max(name: str) -> Column:
        return greatest(f"a.{name}", f"b.{name}")

    max_name_length = greatest(length("a.name"), length("b.name"))
    name_edits = levenshtein("a.name", "b.name")
    birth_edits = levenshtein(
        *(col(f"{side}.birth_date").cast("string") for side in "ab")
    )
    same_birth_key = _swap_invariant_date_key(
        "a.birth_date"
    ) == _swap_invariant_date_key("b.birth_date")
    return pairs.withColumns(
        {
            "name_similarity": zeroifnull(1 - name_edits / max_name_length),
            "name_edits": name_edits,
            "namesakes": pair_max("bearers"),
            "name_commonness": log(pair_max("family_names"))
            + log(pair_max("given_names")),
            "birth_edits": least(birth_edits, when(same_birth_key, 1)),
            **{f"{name}_overlap": estimate_jaccard(name) for name in _SIGNATURE_FIELDS},
        }
    )


def _add_features(pairs: DataFrame) -> DataFrame:
    derived_cols = {
        "same_name": col("name_edits").eqNullSafe(0),
        "one_edit": col("name_edits").eqNullSafe(1),
        "log_namesakes": log("namesakes"),
        "same_birth": col("birth_edits").eqNullSafe(0),
        "mistyped_birth": col("birth_edits").between(1, 2).eqNullSafe(True),
        "other_birth": (col("birth_edits") > 2).eqNullSafe(True),
    }
    recoded_cols = ("name_edits", "namesakes", "birth_edits")
    passthrough_cols = [name for name in EVIDENCE_COLUMNS if name not in recoded_cols]
    assembler = VectorAssembler(
        inputCols=[*passthrough_cols, *derived_cols], outputCol="features"
    )
    return assembler.transform(pairs.withColumns(derived_cols))
