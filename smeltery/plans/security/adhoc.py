"""Ad hoc SQL on the Gold tables, restricted by the caller's role and clearance."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.gold.tables import GOLD_VIEWS, GoldTables
from smeltery.plans.security.access import Reader, view_of_user
from smeltery.runtime.session import create_isolated_session
from smeltery.sources.folder import Source

# Default dashboard query, used when the caller supplies no SQL.
THREATS_VS_STRENGTH_SQL = """
    WITH threats AS (
        SELECT region_id, count(*) AS targets, count_if(predicted_threat = 'high') AS high_threats
        FROM threat_assessment GROUP BY region_id
    ), strength AS (
        SELECT region_id, count(DISTINCT unit_id) AS units, max(attacking_strength) AS best_strength
        FROM effective_unit_strength GROUP BY region_id
    ), alerts AS (
        SELECT region_id, count(*) AS alerts, count(command_id) AS visible_commands
        FROM alerts_with_commands GROUP BY region_id
    )
    SELECT * FROM threats FULL JOIN strength USING (region_id) FULL JOIN alerts USING (region_id)
"""

# Allowlist of logical plan nodes that only read and transform rows. All others are rejected,
# including scripts, table functions, time travel, hints and table names computed at run time.
_ALLOWED_PLAN_NODES = frozenset("""
    Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit
    LocalRelation Offset OneRowRelation Pivot Project Sort SubqueryAlias Union Unpivot
    UnresolvedHaving UnresolvedInlineTable UnresolvedRelation UnresolvedSubqueryColumnAliases
    UnresolvedWith WithWindowDefinition
    """.split())

# Built-in functions that call arbitrary Java methods.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")


def adhoc_gold_sql(
    spark: SparkSession,
    source_dir: str,
    sql: str = THREATS_VS_STRENGTH_SQL,
    role: str = "operator",
    clearance: str = "unclassified",
    gold_dir: str | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """Run a single read-only query on the five Gold tables with the given role and clearance.

    Both default to least privilege. If ``user_id`` is set, that user's role and clearance apply
    instead. The query runs in an isolated session where table names resolve to the reader's
    restricted views. Raises ``PermissionError`` if the query would write, or read any other data.
    """
    reader = Reader(role, clearance)
    session = _create_sandboxed_session(spark)
    referenced_tables = _get_referenced_tables(session, sql)
    gold = GoldTables(Source(session, source_dir), gold_dir)
    for name in referenced_tables:
        view = (
            reader.view(gold, name)
            if user_id is None
            else view_of_user(gold, name, user_id)
        )
        view.createTempView(name)
    try:
        return session.sql(sql)
    except AnalysisException as error:
        if error.getCondition() in ("UNRESOLVED_ROUTINE", "ROUTINE_NOT_FOUND"):
            raise PermissionError(f"unknown or forbidden function: {error}") from error
        raise


def _create_sandboxed_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config, but without its views or JVM reflection."""
    sandbox_conf = {
        "spark.sql.runSQLOnFiles": "false",
        "spark.sql.variable.substitute": "false",
    }
    session = create_isolated_session(spark, sandbox_conf)
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _REFLECTION_FUNCTIONS:
        registry.dropFunction(
            session._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    return session


def _get_referenced_tables(session: SparkSession, sql: str) -> set[str]:
    """Validate a query using Spark's SQL parser and return the Gold tables it references."""
    try:
        parsed_plan = session._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    except ParseException as error:
        raise PermissionError(f"not a single read-only query: {error}") from error
    tables = set()
    for node in _iter_plan_nodes(session, parsed_plan):
        node_type = node.getClass().getSimpleName()
        if node_type not in _ALLOWED_PLAN_NODES:
            raise PermissionError(f"{node_type} is not allowed in a read-only query")
        if node_type != "UnresolvedRelation":
            continue
        name = node.tableName()
        if name.lower() in GOLD_VIEWS:
            tables.add(name.lower())
        # An unqualified name that is not in the catalog can only refer to a CTE.
        elif node.multipartIdentifier().size() > 1 or session.catalog.tableExists(name):
            raise PermissionError(f"{name} is not one of the Gold tables")
    return tables


def _iter_plan_nodes(
    session: SparkSession, parsed_plan: JavaObject
) -> Iterator[JavaObject]:
    """Yield every logical plan node in a parsed query.

    All fields are traversed because Spark's own lists of children and subqueries omit the plans
    inside named windows and some pipe operators.
    """
    plan_cls, iterable_cls, product_cls, dynamic_identifier_cls = map(
        session._jvm.java.lang.Class.forName,
        (
            "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan",
            "scala.collection.Iterable",
            "scala.Product",
            "org.apache.spark.sql.catalyst.analysis.ExpressionWithUnresolvedIdentifier",
        ),
    )
    stack = [parsed_plan]
    while stack:
        node = stack.pop()
        if dynamic_identifier_cls.isInstance(node):
            raise PermissionError("computed names are not allowed in a read-only query")
        if plan_cls.isInstance(node):
            yield node
        if iterable_cls.isInstance(node) or product_cls.isInstance(node):
            fields = (
                node.iterator()
                if iterable_cls.isInstance(node)
                else node.productIterator()
            )
            while fields.hasNext():
                if isinstance(field := fields.next(), JavaObject):
                    stack.append(field)
