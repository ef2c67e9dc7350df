"""Graph jobs: rings of accounts, reporting chains and effective privileges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform
from ledgerline.operators.graph import connected_components, reachable, walk_to_root
from ledgerline.sources.tables import load, load_distinct


def money_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into rings linked by completed transfers (direction ignored)."""
    tx = load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "to_account_id", "type", "status")
    edges = (tx.where((F.col("type") == "transfer") & (F.col("status") == "completed")
                      & F.col("from_account_id").isNotNull() & F.col("to_account_id").isNotNull())
             .select(F.col("from_account_id").alias("src"), F.col("to_account_id").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = comp.join(sizes, "component").withColumnRenamed("node", "account_id") \
        .withColumnRenamed("component", "component_id")
    return conform(out, "account_id BIGINT, component_id BIGINT, size BIGINT")


MONEY_FLOW_COMPONENTS_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT * FROM bank_transactions),
e AS (SELECT from_account_id AS a, to_account_id AS b FROM t
      WHERE type = 'transfer' AND status = 'completed' AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(a, b) AS (SELECT a, a FROM u UNION SELECT r.a, u.b FROM r JOIN u ON r.b = u.a),
c AS (SELECT a AS account_id, MIN(b) AS component_id FROM r GROUP BY a)
SELECT account_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS size FROM c
"""


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management levels above each person and the top of the chain (null on a loop)."""
    staff = load(spark, data_dir, "staff")
    out = walk_to_root(staff.select("emp_id", "manager_id"), "emp_id", "manager_id") \
        .withColumnRenamed("top", "top_manager_id")
    return conform(out, "emp_id BIGINT, depth INT, top_manager_id BIGINT")


REPORTING_CHAIN_SQL = """
WITH RECURSIVE n AS (SELECT s.emp_id, m.emp_id AS up FROM staff s LEFT JOIN staff m ON m.emp_id = s.manager_id),
w(start, cur, depth, path, looped) AS (
  SELECT emp_id, emp_id, 0, [emp_id], FALSE FROM n
  UNION ALL
  SELECT w.start, n.up, w.depth + 1, list_append(w.path, n.up), list_contains(w.path, n.up)
  FROM w JOIN n ON n.emp_id = w.cur WHERE n.up IS NOT NULL AND NOT w.looped),
last AS (SELECT start, MAX(depth) AS d, bool_or(looped) AS looped FROM w GROUP BY start)
SELECT l.start AS emp_id, CASE WHEN l.looped THEN NULL ELSE CAST(l.d AS INTEGER) END AS depth,
       CASE WHEN l.looped THEN NULL ELSE w.cur END AS top_manager_id
FROM last l JOIN w ON w.start = l.start AND w.depth = l.d
"""

PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]


def privileges_held(events: DataFrame) -> DataFrame:
    """``(grantee, object_name, privilege)`` held after grants, revokes, ALL and roles."""
    e = events.select(
        "event_id", "event_at",
        F.upper(F.trim("action")).alias("action"),
        F.lower(F.trim("grantee")).alias("grantee"),
        F.upper(F.trim("privilege")).alias("privilege"),
        F.lower(F.trim("object_name")).alias("object_name"),
        F.lower(F.trim("member_of")).alias("member_of"))
    latest = F.max(F.struct("event_at", "event_id", "action")).alias("last")
    expanded = (e.where(F.col("privilege").isNotNull() & F.col("object_name").isNotNull())
                .withColumn("privilege", F.explode(
                    F.when(F.col("privilege") == "ALL", F.array(*[F.lit(p) for p in PRIVILEGES]))
                    .otherwise(F.array("privilege")))))
    direct = (expanded.groupBy("grantee", "object_name", "privilege").agg(latest)
              .where(F.col("last.action") == "GRANT").drop("last"))
    memberships = (e.where(F.col("member_of").isNotNull()).groupBy("grantee", "member_of").agg(latest)
                   .where(F.col("last.action") == "GRANT").drop("last"))
    roles = reachable(memberships, "grantee", "member_of")
    inherited = (roles.join(direct.withColumnRenamed("grantee", "member_of"), "member_of")
                 .select("grantee", "object_name", "privilege"))
    return direct.unionByName(inherited).distinct()


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who holds which privilege on which table, after revokes and role inheritance."""
    out = privileges_held(load(spark, data_dir, "access_events"))
    return conform(out, "grantee STRING, object_name STRING, privilege STRING")


EFFECTIVE_PRIVILEGES_SQL = """
WITH RECURSIVE e AS (
  SELECT event_id, event_at, upper(trim(action)) AS action, lower(trim(grantee)) AS grantee,
         upper(trim(privilege)) AS privilege, lower(trim(object_name)) AS object_name,
         lower(trim(member_of)) AS member_of FROM access_events),
x AS (SELECT e.*, p.priv FROM e, LATERAL (SELECT unnest(CASE WHEN e.privilege = 'ALL'
        THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE'] ELSE [e.privilege] END) AS priv) p
      WHERE e.privilege IS NOT NULL AND e.object_name IS NOT NULL),
d AS (SELECT grantee, object_name, priv AS privilege FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY grantee, object_name, priv ORDER BY event_at DESC, event_id DESC) AS rn
        FROM x) WHERE rn = 1 AND action = 'GRANT'),
m AS (SELECT grantee, member_of FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY grantee, member_of ORDER BY event_at DESC, event_id DESC) AS rn
        FROM e WHERE member_of IS NOT NULL) WHERE rn = 1 AND action = 'GRANT'),
r(g, role) AS (SELECT grantee, member_of FROM m UNION SELECT r.g, m.member_of FROM r JOIN m ON m.grantee = r.role)
SELECT grantee, object_name, privilege FROM d
UNION
SELECT r.g, d.object_name, d.privilege FROM r JOIN d ON d.grantee = r.role
"""
