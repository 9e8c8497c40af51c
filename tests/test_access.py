from salescope.operators import access
from salescope.operators.views import sales_base
from tests.rows import sale_rows

EMP = "EmployeeKey bigint, Employee string, PreferredName string, IsSalesperson boolean, ManagerKey bigint, Email string"


def employees(spark, links):
    # Made-up staff and sign-in emails for the test.
    return spark.createDataFrame([(k, f"e{k}", None, True, m, f"e{k}@example.test") for k, m in links], EMP)


# 1 is the root; 2,3 report to 1; 4 reports to 2; 5 -> 99 (missing); 6 <-> 7 loop; 8 -> 6 (above a loop); 9 -> 9.
LINKS = [(1, None), (2, 1), (3, 1), (4, 2), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9)]


def test_paths_flag_missing_managers_and_loops(spark):
    got = {r.EmployeeKey: (list(r.Path) if r.Path else None, r.Level, r.Reachable)
           for r in access.employee_paths(employees(spark, LINKS)).collect()}
    assert got == {1: ([1], 1, True), 2: ([1, 2], 2, True), 3: ([1, 3], 2, True), 4: ([1, 2, 4], 3, True),
                   5: (None, None, False), 6: (None, None, False), 7: (None, None, False),
                   8: (None, None, False), 9: (None, None, False)}


def test_chains_stop_at_the_first_repeat(spark):
    got = {r.EmployeeKey: (list(r.Chain), r.End) for r in access.upward_chains(employees(spark, LINKS)).collect()}
    assert got[8] == ([8, 6, 7], "loop") and got[5] == ([5], "missing") and got[4] == ([4, 2, 1], "root")
    assert got[9] == ([9], "loop")


def test_deep_chain_needs_no_depth_limit(spark):
    links = [(1, None)] + [(k, k - 1) for k in range(2, 301)]
    got = {r.EmployeeKey: r.Level for r in access.employee_paths(employees(spark, links)).collect()}
    assert got[300] == 300 and got[1] == 1


def sales_by(spark, salespeople):
    return sale_rows(spark, [{"sale_key": i, "salesperson_key": sp, "total_excluding_tax": 10}
                             for i, sp in enumerate(salespeople)])


def test_hierarchy_filter_covers_the_team_and_ignores_case(spark):
    emp = employees(spark, LINKS)
    base = sales_base(sales_by(spark, [1, 2, 3, 4, 4, 5, 6, 8, None, 42]))
    seen = lambda email: sorted(r.SalespersonKey for r in access.hierarchy_filter(base, emp, email).collect())
    assert seen("e2@example.test") == [2, 4, 4]
    assert seen("  E1@EXAMPLE.TEST ") == [1, 2, 3, 4, 4]
    assert seen("e6@example.test") == [6, 8]
    assert seen("nobody@example.test") == []
    assert set(seen("e1@example.test")) >= set(seen("e2@example.test"))


def test_rollup_sums_own_and_team_revenue(spark):
    got = {r.EmployeeKey: (r.OwnRevenue, r.TeamSize, r.TeamRevenue) for r in
           access.management_chain_rollup(sales_by(spark, [1, 2, 4, 4, 6, 8, 42]), employees(spark, LINKS)).collect()}
    from decimal import Decimal as D
    assert got[1] == (D("10.00"), 4, D("40.00"))
    assert got[2] == (D("10.00"), 2, D("30.00"))
    assert got[3] == (D("0.00"), 1, D("0.00"))
    assert got[6] == (D("10.00"), 3, D("20.00"))


CITY = "CityKey bigint, City string, State string, Country string, Territory string, Population bigint"
GRANT = "principal string, role string, territory string"


def test_territory_filter(spark):
    city = spark.createDataFrame([(1, "a", "s", "c", "North", 1), (2, "b", "s", "c", "South", 1),
                                  (3, "c", "s", "c", None, 1)], CITY)
    # Made-up sign-in names for the test.
    grants = spark.createDataFrame([("Boss ", "ADMIN", None), ("north_mgr", "manager", " NORTH "),
                                    ("idle", "manager", None), ("ghost", "manager", "Atlantis")], GRANT)
    base = sales_base(sale_rows(spark, [{"sale_key": i, "city_key": c} for i, c in enumerate([1, 1, 2, 3, None, 9])]))
    count = lambda p, enabled=True: access.territory_filter(base, city, grants, p, enabled).count()
    assert count("boss") == 6
    assert count("NORTH_MGR") == 2
    assert count("north_mgr", enabled=False) == 6
    assert count("idle") == 0 and count("ghost") == 0 and count("stranger") == 0


def test_filter_defaults_to_the_session_user(spark):
    city = spark.createDataFrame([(1, "a", "s", "c", "North", 1)], CITY)
    user = access.current_principal(spark)
    grants = spark.createDataFrame([(f" {user.upper()} ", "owner", None)], GRANT)
    base = sales_base(sale_rows(spark, [{"sale_key": 1, "city_key": 1}, {"sale_key": 2, "city_key": None}]))
    assert access.territory_filter(base, city, grants).count() == 2
