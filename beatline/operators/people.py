"""Stand-in people of each case: accused, victims, arrests, chargesheets, complainants.

The source has only counts per case.  Every person is generated from those
counts by pure column expressions: ``explode(sequence(1, n))`` for the rows,
hashes of (seed, key, salt) for every draw.  Nothing depends on row order or
partitioning, so a recomputed partition yields the same people, and the work
is spread over the case partitions with no shuffle beyond the id numbering.

Repeat offenders come from a pool of identities.  A repeat slot either takes
one of a few local regulars of the case's unit (so networks form inside a
station) or draws from the whole pool with Zipf-like popularity (so a few
identities recur statewide).  The repeat probabilities are calibrated once
per run from the share of accused in property or organised crime cases, so
the overall repeat share lands near the target whatever the crime mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.codes import chargesheet_type, is_property_crime
from beatline.functions.draws import SEED, integer, uniform, weighted_choice
from beatline.operators.ids import sequential_ids

POOL_SIZE = 40_000
TARGET_REPEAT_SHARE = 0.15
# Relative repeat odds of property/organised versus other crime cases.
PROPERTY_REPEAT_ODDS, OTHER_REPEAT_ODDS = 0.50, 0.10
LOCAL_PICK_SHARE = 0.60
LOCAL_REGULARS_PER_UNIT = 8
ZIPF_EXPONENT = 0.9

# Name parts for invented names: first names are a syllable pair.
MALE_HEADS = ["Ra", "Vi", "Su", "Ka", "Ma", "Na", "Pra", "Shi", "De", "Ha", "Ga", "Ja"]
MALE_TAILS = ["jan", "vin", "resh", "ran", "mesh", "lan", "deep", "kant", "van", "nath"]
FEMALE_HEADS = ["Ra", "Vi", "Su", "La", "Ma", "Na", "Pri", "Shi", "De", "Ka", "Ga", "Ja"]
FEMALE_TAILS = ["ya", "ni", "tha", "shri", "la", "mala", "vati", "rani", "ksha", "dha"]
SURNAMES = ["Rao", "Gowda", "Naik", "Shetty", "Patil", "Hegde", "Kulkarni", "Reddy", "Bhat",
            "Desai", "Joshi", "Kamath", "Pai", "Nayak", "Achar", "Poojary", "Kadam", "Gadag",
            "Hiremath", "Biradar"]


@dataclass(frozen=True)
class RepeatOdds:
    property_p: float
    other_p: float


def _pick(words: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(u * len(words)) + 1).cast("int"))


def invented_name(gender: Column, *keys, salt: str, seed: int = SEED) -> Column:
    """First name from syllables by gender, then a surname; all hashed."""
    u = [uniform(*keys, salt=f"{salt}_{i}", seed=seed) for i in range(3)]
    male = F.concat(_pick(MALE_HEADS, u[0]), _pick(MALE_TAILS, u[1]))
    female = F.concat(_pick(FEMALE_HEADS, u[0]), _pick(FEMALE_TAILS, u[1]))
    first = F.when(gender == "F", female).otherwise(male)
    return F.concat(first, F.lit(" "), _pick(SURNAMES, u[2]))


def repeat_odds(cases: DataFrame) -> RepeatOdds:
    """Calibrate repeat probabilities so the expected repeat share is the target.

    One global aggregate (two sums); its single row is the only value brought
    to the driver.
    """
    prop = is_property_crime(F.col("crime_group_name"))
    row = cases.agg(F.sum(F.when(prop, F.col("accused")).otherwise(0)).alias("p"),
                    F.sum("accused").alias("all")).first()
    total = row["all"] or 0
    f = (row["p"] or 0) / total if total else 0.0
    scale = TARGET_REPEAT_SHARE / (PROPERTY_REPEAT_ODDS * f + OTHER_REPEAT_ODDS * (1 - f))
    return RepeatOdds(min(1.0, PROPERTY_REPEAT_ODDS * scale), min(1.0, OTHER_REPEAT_ODDS * scale))


def _repeat_p(odds: RepeatOdds) -> Column:
    return F.when(is_property_crime(F.col("crime_group_name")), F.lit(odds.property_p)) \
        .otherwise(F.lit(odds.other_p))


def is_repeat_slot(k: Column, odds: RepeatOdds, seed: int = SEED) -> Column:
    return uniform(F.col("fir_id"), k, salt="repeat", seed=seed) < _repeat_p(odds)


def repeat_count(odds: RepeatOdds, seed: int = SEED) -> Column:
    """Repeat offenders among a case's accused, without exploding the slots."""
    slots = F.sequence(F.lit(1), F.greatest(F.col("accused"), F.lit(1)).cast("int"))
    hits = F.filter(slots, lambda k: (k <= F.col("accused")) & is_repeat_slot(k, odds, seed))
    return F.size(hits).cast("long")


def zipf_rank(u: Column, n: int = POOL_SIZE, a: float = ZIPF_EXPONENT) -> Column:
    """Inverse CDF of a continuous power law rank^-a over 1..n."""
    e = 1.0 - a
    r = F.floor(F.pow(F.lit(1.0) + u * F.lit(n ** e - 1.0), F.lit(1.0 / e)))
    return F.least(F.greatest(r, F.lit(1)), F.lit(n)).cast("long")


def accused(cases: DataFrame, odds: RepeatOdds | None = None, seed: int = SEED) -> DataFrame:
    """Stand-in accused: exactly ``accused`` rows per case, person ids A1..An."""
    odds = odds or repeat_odds(cases)
    slots = cases.where(F.col("accused") > 0).select(
        "fir_id", "unit_id", "district_name", "crime_group_name", "crime_head_name",
        "registered_date", F.explode(F.sequence(F.lit(1), F.col("accused").cast("int"))).alias("k"))
    # Numbered before anything is drawn: the drawn columns need not be moved or stored.
    slots = sequential_ids(slots, ["fir_id", "k"], "accused_master_id")
    k = F.col("k")
    rep = is_repeat_slot(k, odds, seed)
    local = uniform("fir_id", k, salt="pool_mode", seed=seed) < LOCAL_PICK_SHARE
    regular = integer(0, LOCAL_REGULARS_PER_UNIT - 1, "fir_id", k, salt="regular", seed=seed)
    local_pool = F.pmod(F.xxhash64(F.lit(seed), F.lit("regular_id"), F.col("unit_id"), regular),
                        F.lit(POOL_SIZE)) + 1
    global_pool = zipf_rank(uniform("fir_id", k, salt="zipf", seed=seed))
    pool = F.when(rep, F.when(local, local_pool).otherwise(global_pool)).otherwise(F.lit(-1))
    out = slots.withColumn("repeat_pool_id", pool.cast("long")).withColumn("is_repeat_offender", rep)
    pool_gender = F.when(uniform("repeat_pool_id", salt="pool_gender", seed=seed) < 0.88, "M") \
        .otherwise("F")
    one_gender = weighted_choice(["M", "F", "T"], [0.85, 0.14, 0.01], "fir_id", "k",
                                 salt="gender", seed=seed)
    gender = F.when(F.col("is_repeat_offender"), pool_gender).otherwise(one_gender)
    out = out.withColumn("gender_id", gender)
    pool_name = invented_name(F.col("gender_id"), "repeat_pool_id", salt="pool_name", seed=seed)
    one_name = invented_name(F.col("gender_id"), "fir_id", "k", salt="name", seed=seed)
    pool_age = integer(18, 54, "repeat_pool_id", salt="pool_age", seed=seed) + \
        integer(0, 5, "fir_id", "k", salt="age_drift", seed=seed)
    one_age = integer(18, 64, "fir_id", "k", salt="age", seed=seed)
    return out.select(
        "fir_id", "k", "unit_id", "district_name", "crime_group_name", "crime_head_name",
        "registered_date",
        F.concat(F.lit("A"), F.col("k").cast("string")).alias("person_id"),
        F.when(F.col("is_repeat_offender"), pool_name).otherwise(one_name).alias("accused_name"),
        F.when(F.col("is_repeat_offender"), pool_age).otherwise(one_age).cast("int")
        .alias("age_year"),
        "gender_id", "is_repeat_offender", "repeat_pool_id", "accused_master_id")


def accused_table(accused_rows: DataFrame) -> DataFrame:
    return accused_rows.select("accused_master_id", F.col("fir_id").alias("case_fir_id"),
                               "person_id", "accused_name", "age_year", "gender_id",
                               "is_repeat_offender", "repeat_pool_id")


# Victim classes: (count column, gender, minor).
VICTIM_CLASSES = [("male", "M", False), ("female", "F", False), ("boy", "M", True),
                  ("girl", "F", True)]


def victims(cases: DataFrame, seed: int = SEED) -> DataFrame:
    """Stand-in victims: exact row counts per case and gender/minor class."""
    classes = F.array(*[F.struct(F.lit(i).alias("cls"), F.col(c).cast("int").alias("n"),
                                 F.lit(g).alias("gender_id"), F.lit(m).alias("is_minor"))
                        for i, (c, g, m) in enumerate(VICTIM_CLASSES)])
    per_class = cases.select("fir_id", F.explode(classes).alias("v")).select("fir_id", "v.*")
    rows = per_class.where(F.col("n") > 0).select(
        "fir_id", "cls", "gender_id", "is_minor",
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))
    age = F.when(F.col("is_minor"), integer(1, 16, "fir_id", "cls", "k", salt="v_age", seed=seed)) \
        .otherwise(integer(18, 79, "fir_id", "cls", "k", salt="v_age", seed=seed))
    out = rows.select(
        F.col("fir_id").alias("case_fir_id"), "cls", "k",
        invented_name(F.col("gender_id"), "fir_id", "cls", "k", salt="v_name", seed=seed)
        .alias("victim_name"),
        age.cast("int").alias("age_year"), "gender_id", "is_minor",
        F.lit(False).alias("victim_police"))
    out = sequential_ids(out, ["case_fir_id", "cls", "k"], "victim_master_id")
    return out.select("victim_master_id", "case_fir_id", "victim_name", "age_year", "gender_id",
                      "is_minor", "victim_police")


def arrests(cases: DataFrame, seed: int = SEED) -> DataFrame:
    """Per case, ``arrests`` distinct accused (consecutive slots from a hashed start)."""
    c = cases.where(F.col("arrests") > 0)
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("arrest_start"), F.col("fir_id")),
                   F.col("accused"))
    rows = c.select("fir_id", "registered_date", "accused", start.alias("start"),
                    F.explode(F.sequence(F.lit(0), (F.col("arrests") - 1).cast("int"))).alias("j"))
    slot = F.pmod(F.col("start") + F.col("j"), F.col("accused")) + 1
    out = rows.select(
        F.col("fir_id").alias("case_fir_id"), "j",
        F.concat(F.lit("A"), slot.cast("string")).alias("person_id"),
        F.when(uniform("fir_id", "j", salt="arrest_type", seed=seed) < 0.88, 1).otherwise(2)
        .cast("int").alias("type_id"),
        F.date_add("registered_date", integer(0, 29, "fir_id", "j", salt="arrest_day", seed=seed))
        .alias("arrest_date"),
        F.when(uniform("fir_id", "j", salt="complainant_accused", seed=seed) < 0.02, 1)
        .otherwise(0).cast("int").alias("is_complainant_accused"))
    out = sequential_ids(out, ["case_fir_id", "j"], "arrest_surrender_id")
    return out.select("arrest_surrender_id", "case_fir_id", "person_id", "type_id",
                      "arrest_date", "is_complainant_accused")


def chargesheets(cases: DataFrame, seed: int = SEED) -> DataFrame:
    """One chargesheet per case with chargesheeted accused, typed from its stage."""
    c = cases.where(F.col("chargesheeted_count") > 0).select(
        F.col("fir_id").alias("case_fir_id"),
        chargesheet_type(F.col("raw_stage")).alias("cstype"),
        F.date_add("registered_date", integer(15, 119, "fir_id", salt="cs_day", seed=seed))
        .alias("csdate"))
    out = sequential_ids(c, ["case_fir_id"], "csid")
    return out.select("csid", "case_fir_id", "cstype", "csdate")


def complainants(cases: DataFrame, seed: int = SEED) -> DataFrame:
    """Exactly one stand-in complainant per case."""
    gender = weighted_choice(["M", "F", "T"], [0.6, 0.39, 0.01], "fir_id", salt="c_gender",
                             seed=seed)
    c = cases.select(F.col("fir_id").alias("case_fir_id"), "fir_id").withColumn("gender_id", gender)
    out = c.select(
        "case_fir_id",
        invented_name(F.col("gender_id"), "fir_id", salt="c_name", seed=seed)
        .alias("complainant_name"),
        integer(18, 74, "fir_id", salt="c_age", seed=seed).alias("age_year"),
        weighted_choice(list(range(1, 13)), [14, 16, 8, 12, 10, 6, 9, 7, 6, 4, 4, 4], "fir_id",
                        salt="occupation", seed=seed).cast("int").alias("occupation_id"),
        weighted_choice(list(range(1, 9)), [70, 14, 6, 2, 2, 2, 2, 2], "fir_id",
                        salt="religion", seed=seed).cast("int").alias("religion_id"),
        weighted_choice(list(range(1, 11)), [25, 30, 15, 8, 5, 4, 4, 3, 3, 3], "fir_id",
                        salt="caste", seed=seed).cast("int").alias("caste_id"),
        "gender_id")
    out = sequential_ids(out, ["case_fir_id"], "complainant_id")
    return out.select("complainant_id", "case_fir_id", "complainant_name", "age_year",
                      "occupation_id", "religion_id", "caste_id", "gender_id")


def persisted_accused(cases: DataFrame, seed: int = SEED) -> DataFrame:
    """Accused for the several passes of network and offender queries: their numbers are stored,
    all else is drawn where it is read."""
    return accused(cases, seed=seed)
