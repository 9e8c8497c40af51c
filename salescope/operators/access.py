"""Row-level filtering by sales territory and by management chain.

These filters decide what a named principal may see in reports. They are
not a security boundary: anyone who can read the Parquet files can bypass
them.

The management chain is resolved by pointer doubling: every employee's
upward chain is extended by the chain of the employee it currently ends at,
so chains double in length per round and ``log2(depth)`` rounds suffice,
with no limit on depth. Loops and missing managers end a chain. Lineage is
cut with a reliable checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast
from salescope.functions.numeric import exact_pct
from salescope.functions.sqltext import clean_sql, pct_sql
from salescope.functions.text import name_key
from salescope.operators.dimensions import CLEAN_CITY_DIM_SQL, CLEAN_EMPLOYEE_DIM_SQL, clean_city_dim, clean_employee_dim
from salescope.operators.measures import dated
from salescope.operators.views import SALES_BASE_VIEW_SQL, sales_base
from salescope.session import ensure_checkpoint_dir
from salescope.sources.inputs import read_input

SEES_ALL_ROLES = ("admin", "owner")


def normalised_grants(grants: DataFrame) -> DataFrame:
    """Grants with principal, role and territory compared ignoring case and edge space."""
    return grants.select(name_key("principal").alias("Principal"), name_key("role").alias("Role"),
                         name_key("territory").alias("TerritoryKey"))


def _city_territory(city_dim: DataFrame) -> DataFrame:
    return city_dim.select(F.col("CityKey").alias("__ck"), F.lower(F.col("Territory")).alias("TerritoryKey"))


def current_principal(spark: SparkSession) -> str:
    """The signed-in user of the Spark session, for filters called without a principal."""
    return spark.range(1).select(F.current_user().alias("u")).first()["u"]


def sees_everything(grants: DataFrame, principal: str) -> bool:
    """Whether the principal holds an admin or owner grant (one tiny lookup)."""
    key = principal.strip().lower()
    g = normalised_grants(grants)
    return g.where((F.col("Principal") == key) & F.col("Role").isin(*SEES_ALL_ROLES)).limit(1).count() > 0


def visible_cities(grants: DataFrame, city_dim: DataFrame, principal: str) -> DataFrame:
    """City keys in the territories the principal manages."""
    key = principal.strip().lower()
    g = normalised_grants(grants)
    terr = (g.where((F.col("Principal") == key) & (F.col("Role") == "manager") & F.col("TerritoryKey").isNotNull())
            .select("TerritoryKey").distinct())
    return _city_territory(city_dim).join(terr, "TerritoryKey", "left_semi").select("__ck")


def territory_filter(base: DataFrame, city_dim: DataFrame, grants: DataFrame, principal: str | None = None,
                     enabled: bool = True, city_raw: DataFrame | None = None) -> DataFrame:
    """Rows the principal may see, of the base view or of a sale table.

    Admins and owners (and everyone, when the filter is disabled) see all
    rows. A manager sees the rows of cities in their territories; rows with no
    city or an unmatched one stay hidden. Anyone else sees nothing. The city
    list is bounded by the city dimension and is broadcast after a size check.
    Without a ``principal`` the session's signed-in user is used.
    """
    if principal is None:
        principal = current_principal(base.sparkSession)
    if not enabled or sees_everything(grants, principal):
        return base
    cities = bounded_broadcast(visible_cities(grants, city_dim, principal), city_raw)
    city = base["CityKey" if "CityKey" in base.columns else "city_key"]
    return base.join(cities, city == cities["__ck"], "left_semi")


def principal_visibility(sale: DataFrame, city_dim: DataFrame, grants: DataFrame) -> DataFrame:
    """Rows and revenue each granted principal sees under the territory filter.

    One pass over the fact: it is reduced to cities first (materialised in
    the shared checkpoint folder, a few thousand rows), then attributed to
    territories and principals, all of which are small.
    """
    g = normalised_grants(grants)
    principals = g.groupBy("Principal").agg(F.max(F.col("Role").isin(*SEES_ALL_ROLES)).alias("SeesAll"))
    ensure_checkpoint_dir(sale.sparkSession)
    by_city = (sale.groupBy("city_key").agg(F.count(F.lit(1)).alias("n"), F.sum("total_excluding_tax").alias("rev"))
               .checkpoint())
    total = by_city.agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")).first()
    by_terr = (by_city.join(_city_territory(city_dim), by_city["city_key"] == F.col("__ck"), "inner")
               .groupBy("TerritoryKey").agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")))
    managed = (g.where((F.col("Role") == "manager") & F.col("TerritoryKey").isNotNull())
               .select("Principal", "TerritoryKey").distinct())
    per = (managed.join(by_terr, "TerritoryKey", "inner").groupBy("Principal")
           .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")))
    out = principals.join(per, "Principal", "left")
    all_rows = F.lit(int(total["n"] or 0)).cast("bigint")
    all_rev = F.lit(total["rev"] if total["rev"] is not None else 0).cast("decimal(38,2)")
    return out.select(
        "Principal", "SeesAll",
        F.when(F.col("SeesAll"), all_rows).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("VisibleRows"),
        F.when(F.col("SeesAll"), all_rev).otherwise(F.coalesce("rev", F.lit(0))).cast("decimal(38,2)")
        .alias("VisibleRevenue"))


def territory_manager_scorecard(sale: DataFrame, city_dim: DataFrame, grants: DataFrame) -> DataFrame:
    """Yearly revenue, profit, margin and growth for each manager over the rows they see."""
    g = normalised_grants(grants)
    principals = g.groupBy("Principal").agg(F.max(F.col("Role").isin(*SEES_ALL_ROLES)).alias("SeesAll"))
    managers = principals.where(~F.col("SeesAll")).select("Principal")
    ensure_checkpoint_dir(sale.sparkSession)
    by_city = (dated(sale).groupBy("city_key", F.year("invoice_date_key").alias("Year"))
               .agg(F.sum("total_excluding_tax").alias("rev"), F.sum("profit").alias("prof")).checkpoint())
    bounds = by_city.agg(F.min("Year").alias("lo"), F.max("Year").alias("hi")).first()
    if bounds["lo"] is None:
        years = managers.select("Principal", F.lit(None).cast("int").alias("Year")).where(F.lit(False))
    else:
        years = managers.select("Principal", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("Year"))
    by_terr = (by_city.join(_city_territory(city_dim), by_city["city_key"] == F.col("__ck"), "inner")
               .groupBy("TerritoryKey", "Year").agg(F.sum("rev").alias("rev"), F.sum("prof").alias("prof")))
    managed = (g.where((F.col("Role") == "manager") & F.col("TerritoryKey").isNotNull())
               .select("Principal", "TerritoryKey").distinct())
    per = (managed.join(by_terr, "TerritoryKey", "inner").groupBy("Principal", "Year")
           .agg(F.sum("rev").alias("rev"), F.sum("prof").alias("prof")))
    j = years.join(per, ["Principal", "Year"], "left")
    zero = F.lit(0).cast("decimal(38,2)")
    rev = F.coalesce(F.col("rev"), zero).cast("decimal(38,2)")
    prof = F.coalesce(F.col("prof"), zero).cast("decimal(38,2)")
    out = j.select("Principal", "Year", rev.alias("Revenue"), prof.alias("Profit"))
    prior = F.lag("Revenue", 1).over(Window.partitionBy("Principal").orderBy("Year"))
    out = out.withColumn("PriorRevenue", prior.cast("decimal(38,2)"))
    return out.select("Principal", "Year", "Revenue", "Profit",
                      exact_pct(F.col("Profit"), F.col("Revenue")).alias("MarginPct"), "PriorRevenue",
                      exact_pct(F.col("Revenue") - F.col("PriorRevenue"), F.col("PriorRevenue")).alias("GrowthPct"))


# --------------------------------------------------------------------------- management chain

def upward_chains(employee_dim: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """For every employee, the chain of keys upward from itself, and how it ends.

    ``Chain`` starts with the employee and follows ``ManagerKey`` until a
    root (``End = 'root'``), a manager key with no employee row
    (``'missing'``) or a key already in the chain (``'loop'``); each key
    appears once.
    """
    spark = spark or employee_dim.sparkSession
    ensure_checkpoint_dir(spark)
    links = employee_dim.select(F.col("EmployeeKey").alias("k"), F.col("ManagerKey").alias("m"))
    known = links.select(F.col("k").alias("mk")).withColumn("present", F.lit(True))
    state = (links.join(known, links["m"] == known["mk"], "left")
             .select("k", F.array("k").alias("chain"), F.col("m").alias("nxt"),
                     F.when(F.col("m").isNull(), F.lit("root"))
                     .when(F.col("present").isNull(), F.lit("missing"))
                     .when(F.col("m") == F.col("k"), F.lit("loop"))
                     .otherwise(F.lit("open")).alias("end")))
    state = state.checkpoint()
    while not state.where(F.col("end") == "open").isEmpty():
        a = state.where(F.col("end") == "open").alias("a")
        b = state.alias("b")
        joined = a.join(b, F.col("a.nxt") == F.col("b.k"), "inner")
        merged = F.concat(F.col("a.chain"), F.col("b.chain"))
        chain = F.array_distinct(merged)
        repeated = (F.size(chain) < F.size(merged)) | F.array_contains(chain, F.col("b.nxt"))
        stepped = joined.select(
            F.col("a.k").alias("k"), chain.alias("chain"), F.col("b.nxt").alias("nxt"),
            F.when(F.col("b.end") == "loop", F.lit("loop"))
            .when((F.col("b.end") == "open") & repeated, F.lit("loop"))
            .when(F.size(chain) < F.size(merged), F.lit("loop"))
            .otherwise(F.col("b.end")).alias("end"))
        state = state.where(F.col("end") != "open").unionByName(stepped).checkpoint()
    return state.select(F.col("k").alias("EmployeeKey"), F.col("chain").alias("Chain"), F.col("end").alias("End"))


def employee_paths(employee_dim: DataFrame) -> DataFrame:
    """Root-to-self key path per employee; NULL path for those cut off from the top."""
    chains = upward_chains(employee_dim)
    reachable = F.col("End") == "root"
    return chains.select(
        "EmployeeKey",
        F.when(reachable, F.reverse("Chain")).alias("Path"),
        F.when(reachable, F.size("Chain")).cast("int").alias("Level"),
        reachable.alias("Reachable"))


def chain_pairs(chains: DataFrame) -> DataFrame:
    """(Member, Leader) for every employee and each key on its upward chain, itself included."""
    return chains.select(F.col("EmployeeKey").alias("Member"), F.explode("Chain").alias("Leader"))


def hierarchy_filter(base: DataFrame, employee_dim: DataFrame, email: str,
                     employee_raw: DataFrame | None = None) -> DataFrame:
    """Base-view rows sold by the signed-in employee or anyone below them."""
    key = email.strip().lower()
    callers = employee_dim.where(F.col("Email") == key).select(F.col("EmployeeKey").alias("Leader"))
    pairs = chain_pairs(upward_chains(employee_dim))
    in_scope = pairs.join(callers, "Leader", "left_semi").select(F.col("Member").alias("__sp")).distinct()
    scope = bounded_broadcast(in_scope, employee_raw)
    return base.join(scope, base["SalespersonKey"] == scope["__sp"], "left_semi")


def management_chain_rollup(sale: DataFrame, employee_dim: DataFrame,
                            employee_raw: DataFrame | None = None) -> DataFrame:
    """Own revenue, team size and team revenue of every employee."""
    own = (sale.where(F.col("salesperson_key").isNotNull())
           .groupBy(F.col("salesperson_key").alias("Member")).agg(F.sum("total_excluding_tax").alias("own")))
    chains = upward_chains(employee_dim)
    pairs = chain_pairs(chains)
    zero = F.lit(0).cast("decimal(38,2)")
    with_own = pairs.join(own, "Member", "left")
    team = with_own.groupBy(F.col("Leader").alias("EmployeeKey")).agg(
        F.count(F.lit(1)).cast("bigint").alias("TeamSize"),
        F.coalesce(F.sum("own"), zero).cast("decimal(38,2)").alias("TeamRevenue"))
    mine = chains.select("EmployeeKey").join(own.withColumnRenamed("Member", "EmployeeKey"), "EmployeeKey", "left")
    return (mine.join(team, "EmployeeKey", "left")
            .select("EmployeeKey", F.coalesce("own", zero).cast("decimal(38,2)").alias("OwnRevenue"),
                    "TeamSize", "TeamRevenue"))


# --------------------------------------------------------------------------- jobs
# Each job reads its input tables from a data folder and runs the operator with its defaults.

def run_territory_row_filter(spark: SparkSession, data_dir: str, principal: str = "Lakeside_Manager",
                             enabled: bool = True) -> DataFrame:
    raw = read_input(spark, data_dir, "city")
    return territory_filter(sales_base(read_input(spark, data_dir, "sale")), clean_city_dim(raw),
                            read_input(spark, data_dir, "access_grant"), principal, enabled, raw)


def run_principal_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return principal_visibility(read_input(spark, data_dir, "sale"),
                                clean_city_dim(read_input(spark, data_dir, "city")),
                                read_input(spark, data_dir, "access_grant"))


def run_territory_manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return territory_manager_scorecard(read_input(spark, data_dir, "sale"),
                                       clean_city_dim(read_input(spark, data_dir, "city")),
                                       read_input(spark, data_dir, "access_grant"))


def run_employee_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_paths(clean_employee_dim(read_input(spark, data_dir, "employee")))


def default_signed_in_email(employee_dim: DataFrame) -> str:
    """The sign-in email of the head of the tree (the smallest root key with an email)."""
    row = (employee_dim.where(F.col("ManagerKey").isNull() & F.col("Email").isNotNull())
           .orderBy("EmployeeKey").select("Email").first())
    return row["Email"] if row else ""


def run_hierarchy_row_filter(spark: SparkSession, data_dir: str, email: str | None = None) -> DataFrame:
    raw = read_input(spark, data_dir, "employee")
    dim = clean_employee_dim(raw)
    if email is None:
        email = default_signed_in_email(dim)
    return hierarchy_filter(sales_base(read_input(spark, data_dir, "sale")), dim, email, raw)


def run_management_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_input(spark, data_dir, "employee")
    return management_chain_rollup(read_input(spark, data_dir, "sale"), clean_employee_dim(raw), raw)


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

_GRANTS = (f"SELECT lower({clean_sql('principal')}) AS Principal, lower({clean_sql('role')}) AS Role, "
           f"lower({clean_sql('territory')}) AS TerritoryKey FROM access_grant")


def territory_row_filter_sql(principal: str) -> str:
    key = principal.strip().lower().replace("'", "''")
    return f"""
WITH g AS ({_GRANTS}), c AS ({CLEAN_CITY_DIM_SQL}), b AS ({SALES_BASE_VIEW_SQL})
SELECT b.* FROM b
WHERE EXISTS (SELECT 1 FROM g WHERE Principal = '{key}' AND Role IN ('admin', 'owner'))
   OR b.CityKey IN (SELECT c.CityKey FROM c JOIN g ON lower(c.Territory) = g.TerritoryKey
                    WHERE g.Principal = '{key}' AND g.Role = 'manager')
"""


TERRITORY_ROW_FILTER_SQL = territory_row_filter_sql("Lakeside_Manager")

PRINCIPAL_VISIBILITY_SQL = f"""
WITH g AS ({_GRANTS}), c AS ({CLEAN_CITY_DIM_SQL}),
 p AS (SELECT Principal, bool_or(Role IN ('admin', 'owner')) AS SeesAll FROM g GROUP BY 1),
 m AS (SELECT DISTINCT g.Principal, c.CityKey FROM g JOIN c ON lower(c.Territory) = g.TerritoryKey WHERE g.Role = 'manager'),
 v AS (SELECT m.Principal, count(*) AS n, sum(s.total_excluding_tax) AS rev FROM m JOIN sale s ON s.city_key = m.CityKey GROUP BY 1),
 t AS (SELECT count(*) AS n, sum(total_excluding_tax) AS rev FROM sale)
SELECT p.Principal, p.SeesAll,
       CAST(CASE WHEN p.SeesAll THEN t.n ELSE COALESCE(v.n, 0) END AS BIGINT) AS VisibleRows,
       CAST(CASE WHEN p.SeesAll THEN COALESCE(t.rev, 0) ELSE COALESCE(v.rev, 0) END AS DECIMAL(38,2)) AS VisibleRevenue
FROM p LEFT JOIN v USING (Principal), t
"""

TERRITORY_MANAGER_SCORECARD_SQL = f"""
WITH g AS ({_GRANTS}), c AS ({CLEAN_CITY_DIM_SQL}),
 p AS (SELECT Principal FROM g GROUP BY 1 HAVING NOT bool_or(Role IN ('admin', 'owner'))),
 b AS (SELECT min(year(invoice_date_key)) AS lo, max(year(invoice_date_key)) AS hi FROM sale),
 y AS (SELECT p.Principal, CAST(unnest(range(b.lo, b.hi + 1)) AS INTEGER) AS Year FROM p, b),
 m AS (SELECT DISTINCT g.Principal, c.CityKey FROM g JOIN c ON lower(c.Territory) = g.TerritoryKey WHERE g.Role = 'manager'),
 v AS (SELECT m.Principal, CAST(year(s.invoice_date_key) AS INTEGER) AS Year, sum(s.total_excluding_tax) AS rev,
              sum(s.profit) AS prof
       FROM m JOIN sale s ON s.city_key = m.CityKey WHERE s.invoice_date_key IS NOT NULL GROUP BY 1, 2),
 j AS (SELECT y.Principal, y.Year, CAST(COALESCE(v.rev, 0) AS DECIMAL(38,2)) AS Revenue,
              CAST(COALESCE(v.prof, 0) AS DECIMAL(38,2)) AS Profit FROM y LEFT JOIN v USING (Principal, Year)),
 k AS (SELECT *, CAST(lag(Revenue) OVER (PARTITION BY Principal ORDER BY Year) AS DECIMAL(38,2)) AS PriorRevenue FROM j)
SELECT Principal, Year, Revenue, Profit, {pct_sql('Profit', 'Revenue')} AS MarginPct, PriorRevenue,
       {pct_sql('Revenue - PriorRevenue', 'PriorRevenue')} AS GrowthPct
FROM k
"""


def _walk_sql() -> str:
    """DuckDB: every employee's upward chain (keys once each) and how it ends."""
    return f"""
WITH RECURSIVE e AS ({CLEAN_EMPLOYEE_DIM_SQL}),
 walk(EmployeeKey, cur, chain) AS (
   SELECT EmployeeKey, ManagerKey, [EmployeeKey] FROM e
   UNION ALL
   SELECT w.EmployeeKey, e.ManagerKey, list_append(w.chain, e.EmployeeKey)
   FROM walk w JOIN e ON e.EmployeeKey = w.cur WHERE NOT list_contains(w.chain, e.EmployeeKey)),
 ranked AS (SELECT *, row_number() OVER (PARTITION BY EmployeeKey ORDER BY len(chain) DESC) AS rn FROM walk)
SELECT EmployeeKey, chain, cur IS NULL AS reachable FROM ranked WHERE rn = 1
"""


EMPLOYEE_PATHS_SQL = f"""
WITH c AS ({_walk_sql()})
SELECT EmployeeKey, CASE WHEN reachable THEN list_reverse(chain) END AS Path,
       CAST(CASE WHEN reachable THEN len(chain) END AS INTEGER) AS Level, reachable AS Reachable
FROM c
"""

MANAGEMENT_PAIRS_SQL = f"""SELECT EmployeeKey AS Member, unnest(chain) AS Leader FROM ({_walk_sql()})"""

MANAGEMENT_CHAIN_ROLLUP_SQL = f"""
WITH own AS (SELECT salesperson_key AS Member, sum(total_excluding_tax) AS own FROM sale
             WHERE salesperson_key IS NOT NULL GROUP BY 1),
 p AS ({MANAGEMENT_PAIRS_SQL}),
 team AS (SELECT p.Leader AS EmployeeKey, CAST(count(*) AS BIGINT) AS TeamSize,
                 CAST(COALESCE(sum(own.own), 0) AS DECIMAL(38,2)) AS TeamRevenue
          FROM p LEFT JOIN own USING (Member) GROUP BY 1),
 e AS ({CLEAN_EMPLOYEE_DIM_SQL})
SELECT e.EmployeeKey, CAST(COALESCE(own.own, 0) AS DECIMAL(38,2)) AS OwnRevenue, team.TeamSize, team.TeamRevenue
FROM e LEFT JOIN own ON own.Member = e.EmployeeKey LEFT JOIN team ON team.EmployeeKey = e.EmployeeKey
"""

HIERARCHY_ROW_FILTER_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEE_DIM_SQL}),
 caller AS (SELECT Email FROM e WHERE ManagerKey IS NULL AND Email IS NOT NULL ORDER BY EmployeeKey LIMIT 1),
 callers AS (SELECT EmployeeKey FROM e WHERE Email = (SELECT Email FROM caller)),
 scope AS (SELECT DISTINCT Member FROM ({MANAGEMENT_PAIRS_SQL}) WHERE Leader IN (SELECT EmployeeKey FROM callers)),
 b AS ({SALES_BASE_VIEW_SQL})
SELECT b.* FROM b WHERE b.SalespersonKey IN (SELECT Member FROM scope)
"""
