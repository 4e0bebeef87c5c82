"""Coding rules over case text: unit types, chargesheet types, categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit type rules, first match wins, tested on the upper-cased unit name.
UNIT_TYPE_RULES = [
    (6, ["TRAFFIC"]),
    (2, ["CIRCLE"]),
    (5, ["COMMISSIONERATE", "CCB", "CITY"]),
    (4, ["DAR", "ARMED RESERVE"]),
    (7, ["CID", "ISD", "RAILWAY", "COASTAL"]),
    (3, ["SUB-DIV", "SUBDIVISION"]),
]
UNIT_TYPE_DEFAULT = 1

# Crime group keywords of property and organised crime (upper case, substring match).
PROPERTY_ORGANISED_KEYWORDS = [
    "THEFT", "ROBBERY", "DACOITY", "BURGLARY", "CHEATING", "CRIMINAL BREACH OF TRUST",
    "CRIMINAL MISAPPROPRIATION", "RECEIVING OF STOLEN PROPERTY", "COUNTERFEITING",
    "FORGERY", "CRIMINAL CONSPIRACY", "NARCOTIC DRUGS", "DOCUMENTS & PROPERTY MARKS",
    "ARMS ACT",
]

# Map categories of crime groups, first match wins, on the upper-cased group.
CRIME_CATEGORY_RULES = [
    ("THEFT", ["THEFT"]),
    ("BURGLARY", ["BURGLARY"]),
    ("VIOLENT", ["ROBBERY", "DACOITY", "MURDER", "HOMICIDE", "HEINOUS", "RIOTS"]),
    ("CYBER", ["CYBER", "CHEATING", "FRAUD"]),
    ("NARCOTICS", ["NARCOTICS", "DRUG", "EXCISE"]),
]
CRIME_CATEGORY_DEFAULT = "OTHER"

# Dashboard severity labels of the five busiest hotspots, by position 1..5.
HOTSPOT_SEVERITY_BY_POSITION = ["critical", "high", "high", "medium", "low"]

# Suffixes removed from unit and district names to get a zone label.
ZONE_SUFFIXES = [" PS", " Police Station", " City", " Dist"]


def contains_any(col: Column, words: list[str]) -> Column:
    cond = None
    for w in words:
        c = col.contains(w)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def first_match(col: Column, rules, default) -> Column:
    """``CASE`` chain: the first rule whose any word is contained wins."""
    expr = None
    for value, words in rules:
        cond = contains_any(col, words)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def unit_type_id(unit_name: Column) -> Column:
    return first_match(F.upper(unit_name), UNIT_TYPE_RULES, UNIT_TYPE_DEFAULT).cast("int")


def chargesheet_type(stage: Column) -> Column:
    """A = charge sheeted, B = false case, C = undetected or untraced."""
    up = F.upper(stage)
    return (F.when(contains_any(up, ["FALSE CASE"]), F.lit("B"))
            .when(contains_any(up, ["UNDETECTED", "UN TRACED", "UNTRACED"]), F.lit("C"))
            .otherwise(F.lit("A")))


def is_property_crime(group: Column) -> Column:
    return contains_any(F.upper(group), PROPERTY_ORGANISED_KEYWORDS)


def crime_category(group: Column) -> Column:
    return first_match(F.upper(group), CRIME_CATEGORY_RULES, CRIME_CATEGORY_DEFAULT)


def zone_name(name: Column) -> Column:
    """Remove each zone suffix once (its first occurrence), wherever it occurs."""
    out = name
    for suffix in ZONE_SUFFIXES:
        out = remove_first(out, suffix)
    return out


def remove_first(col: Column, text: str) -> Column:
    pos = F.instr(col, text)
    tail = F.substr(col, pos + F.lit(len(text)))
    head = F.substr(col, F.lit(1), pos - F.lit(1))
    return F.when(pos > 0, F.concat(head, tail)).otherwise(col)


def severity_by_position(position: Column) -> Column:
    arr = F.array(*[F.lit(s) for s in HOTSPOT_SEVERITY_BY_POSITION])
    return F.element_at(arr, position.cast("int"))
