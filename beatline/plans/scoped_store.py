"""Ad-hoc SQL on the case store for a role, on the rows of its jurisdiction only.

Each published table becomes a view cut to the role's station or district.  A query is
looked at after Spark has resolved its names and before it runs: it may read these views and
nothing else, whether by file, catalog or global view, and may call no code outside Spark's functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.plans.case_store import CASE_TABLES, rebuild_case_store, row_counts
from beatline.plans.governance import ScopeError, check_role, mask_people
from beatline.sources.store import published_tables
from beatline.streaming.sinks import scratch_folder

#: The column that ties a table's rows to a case, a unit or a district.
CASE_KEYS = {
    "stage_fir_records": "case_id", "build_case_master": "case_id", "build_case_wide": "case_id",
    "link_case_officer_court": "case_id", "parse_act_sections": "fir_id", "hotspot_clusters": "fir_id",
    "synthesize_accused": "case_fir_id", "synthesize_victims": "case_fir_id",
    "synthesize_complainants": "case_fir_id", "synthesize_arrests": "case_fir_id",
    "synthesize_chargesheets": "case_fir_id",
}
UNIT_KEYS = {"build_unit_dim": "unit_id", "build_employee_dim": "unit_id"}
DISTRICT_KEYS = {
    "build_district_dim": "district_id", "build_court_dim": "district_id",
    "build_fact_crime_agg": "district_name", "build_fact_crime_geo": "district_name",
    "crime_monthly": "district", "build_network_summary": "district_name",
    "trend_model_benchmark": "district", "trend_forecast": "district",
    "hotspot_model_benchmark": "district_name", "hotspot_summary": "district_name",
}
OPEN_TABLES = {"build_crime_head_dim", "build_crime_sub_head_dim", "build_case_status_dim", "build_gravity_dim",
               "build_act_dim", "build_section_dim", "build_head_act_section"}
NAMES = ("accused_name", "victim_name", "complainant_name")

#: What a query may be made of.  Anything else is refused, such as scripts and scans of files or catalog tables.
QUERY_NODES = {
    "Aggregate", "CTERelationDef", "CTERelationRef", "Deduplicate", "Distinct", "Except", "Expand", "Filter",
    "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin", "LocalLimit", "LocalRelation", "Offset",
    "OneRowRelation", "Project", "Range", "RepartitionByExpression", "Sort", "SubqueryAlias", "Union", "View",
    "Window", "WithCTE"}
#: Expressions that run other code than Spark's own functions.
FOREIGN_CODE = ("Reflect", "UDF", "UDAF", "UDTF", "UserDefined", "ScalaAggregator", "V2Function", "ApplyFunction")
PLAN_EXPRESSION = "org.apache.spark.sql.catalyst.expressions.PlanExpression"


def scoped_tables(tables: dict[str, DataFrame], role: str, scope_id=None) -> dict[str, DataFrame]:
    """``tables`` cut to what the role may read; a table without a rule is left out.

    A station officer (SHO) reads the cases, officers and unit of the station and the aggregates
    of its district, a district chief (SP) those of the district, the state administrator all.
    """
    check_role(role, scope_id)
    if role == "SCRB_ADMIN":
        return {name: df for name, df in tables.items()
                if name in OPEN_TABLES or name in CASE_KEYS | UNIT_KEYS | DISTRICT_KEYS}
    units = tables["build_unit_dim"].where(
        F.col("unit_id" if role == "SHO" else "district_id") == int(scope_id)).select("unit_id", "district_id")
    by_id = tables["build_district_dim"].select("district_id", "district_name")
    if role == "SP":
        districts = by_id.where(F.col("district_id") == int(scope_id))
    else:
        districts = by_id.join(units.select("district_id"), "district_id", "left_semi")
    if (units if role == "SHO" else districts).isEmpty():
        raise ScopeError(f"scope id {scope_id} names no {'unit' if role == 'SHO' else 'district'}")
    master = tables["build_case_master"].select("case_id", F.col("police_station_id").alias("unit_id"))
    cases = (master.join(units, "unit_id", "left_semi")
             .join(tables["stage_fir_records"].select("case_id", "fir_id"), "case_id"))
    districts = districts.withColumn("district", F.col("district_name"))

    seen = {name: df for name, df in tables.items() if name in OPEN_TABLES}
    for keys, allowed in ((CASE_KEYS, cases.withColumn("case_fir_id", F.col("fir_id"))),
                          (UNIT_KEYS, units), (DISTRICT_KEYS, districts)):
        seen |= {name: df.join(allowed.select(keys[name]), keys[name], "left_semi")
                 for name, df in tables.items() if name in keys}
    return {name: seen[name] for name in tables if name in seen}


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _kind(node) -> str:
    return node.getClass().getSimpleName()


def plan_nodes(plan, has_plan) -> Iterator[tuple[object, list]]:
    """Each node of a resolved plan with its expressions, subqueries included; what a view is made of is left out."""
    expressions, pending = [], _items(plan.expressions())
    while pending:
        expressions.append(expression := pending.pop())
        pending += _items(expression.children())
        if has_plan(expression):
            yield from plan_nodes(expression.plan(), has_plan)
    yield plan, expressions
    if _kind(plan) != "View":
        for child in _items(plan.children()):
            yield from plan_nodes(child, has_plan)


class ScopedStore:
    """The views of one role, open to reading queries only."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self._session, self.tables = spark, tables
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    def query(self, statement: str) -> DataFrame:
        """The result of a reading query; ScopeError if it reaches for anything but the views."""
        # In brackets, only a query can be parsed: no settings, no writes, no new views.
        df = self._session.sql(f"SELECT * FROM (\n{statement}\n)")
        gateway = self._session.sparkContext._gateway
        has_plan = partial(is_instance_of, gateway, java_class=PLAN_EXPRESSION)
        for node, expressions in plan_nodes(df._jdf.queryExecution().analyzed(), has_plan):
            if _kind(node) == "View":
                name = node.desc().identifier()
                if not node.isTempView() or name.database().isDefined() or name.table() not in self.tables:
                    raise ScopeError(f"{name.unquotedString()} is not open to this role")
            elif _kind(node) not in QUERY_NODES:
                raise ScopeError(f"only queries of the store's tables can run, not {_kind(node)}")
            for kind in map(_kind, expressions):
                if any(word in kind for word in FOREIGN_CODE):
                    raise ScopeError(f"{kind} runs code from outside the store")
        return df


def open_store(spark: SparkSession, store: str, role: str, scope_id=None, clearance: int = 1) -> ScopedStore:
    """The last published tables of ``store`` for a role; names of people are hidden below clearance 3."""
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    tables = scoped_tables(published_tables(session, store), role, scope_id)
    return ScopedStore(session, {name: mask_people(df, clearance, NAMES) for name, df in tables.items()})


def open_scoped_store(spark: SparkSession, base: str, role: str = "SCRB_ADMIN", scope_id=None,
                      store: str | None = None) -> DataFrame:
    """How many rows of each case table a role can read.

    ``store`` is a folder that ``rebuild_case_store`` has published to; by default the case tables are
    published to a new one first.
    """
    check_role(role, scope_id)
    if store is None:
        store = scratch_folder(spark, "case-store")
        rebuild_case_store(spark, base, store, models=False)
    opened = open_store(spark, store, role, scope_id)
    return row_counts({name: opened.tables[name] for name in CASE_TABLES}, "visible_rows")
