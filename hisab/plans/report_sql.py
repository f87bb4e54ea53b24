"""Plain SQL statements of what the drill-down, daily, share and investment jobs compute.

DuckDB dialect, over the raw tables registered as views under their names,
with every job parameter at its default.  Grids are written as explicit
joins of observed periods and keys, independent of the Spark operators.
"""

from hisab.plans.cashflow_sql import POSTED_EXPENSES_CTE, POSTED_INVESTMENTS_CTE

_MONTH = "CAST(date_trunc('month', date) AS DATE)"


def _days(month: str) -> str:
    """Every calendar day of the month starting at ``month``, one row each."""
    return (f"CAST(unnest(generate_series(CAST({month} AS TIMESTAMP), CAST(last_day({month}) AS TIMESTAMP), "
            f"INTERVAL 1 DAY)) AS DATE)")


def _month_grid(where: str, key: str) -> str:
    """Month x key cells of the filtered expenses, zero-filled, in EUR."""
    return f"""WITH {POSTED_EXPENSES_CTE},
r AS (SELECT ledger_id, {_MONTH} AS month, {key} AS key, amount_eur AS measure FROM posted_expenses WHERE {where}),
months AS (SELECT DISTINCT ledger_id, month FROM r),
keys AS (SELECT DISTINCT ledger_id, key FROM r),
cells AS (SELECT ledger_id, month, key, sum(measure) AS amount FROM r GROUP BY ALL)
SELECT m.ledger_id, m.month, k.key AS {key}, coalesce(c.amount, 0.0) AS amount
FROM months m JOIN keys k ON k.ledger_id = m.ledger_id
LEFT JOIN cells c ON c.ledger_id = m.ledger_id AND c.month = m.month AND c.key = k.key
"""


FILTER_EXPENSES_SQL = f"""WITH {POSTED_EXPENSES_CTE}
SELECT entry_id, ledger_id, date, region, category, subcategory, subsubcategory, amount_eur AS measure
FROM posted_expenses
"""

MONTHLY_BY_CATEGORY_SQL = _month_grid("TRUE", "category")
MONTHLY_BY_SUBCATEGORY_SQL = _month_grid("category = 'Food'", "subcategory")
MONTHLY_BY_SUBSUBCATEGORY_SQL = _month_grid("category = 'Food' AND subcategory = 'Groceries'", "subsubcategory")

PIVOT_MARGINS_SQL = f"""WITH g AS ({MONTHLY_BY_CATEGORY_SQL})
SELECT ledger_id, month, category, sum(amount) AS amount
FROM g GROUP BY GROUPING SETS ((ledger_id, month, category), (ledger_id, month), (ledger_id, category), (ledger_id))
"""

EXPENSE_DRILLDOWN_REPORT_SQL = f"""WITH {POSTED_EXPENSES_CTE},
r AS (SELECT ledger_id, {_MONTH} AS month, category, subcategory, subsubcategory, amount_eur AS measure
      FROM posted_expenses),
g1 AS (
  SELECT m.ledger_id, NULL::VARCHAR AS pc, NULL::VARCHAR AS ps, m.month, k.key,
         coalesce((SELECT sum(measure) FROM r WHERE r.ledger_id = m.ledger_id AND r.month = m.month
                   AND r.category = k.key), 0.0) AS amount
  FROM (SELECT DISTINCT ledger_id, month FROM r) m
  JOIN (SELECT DISTINCT ledger_id, category AS key FROM r) k ON k.ledger_id = m.ledger_id),
g2 AS (
  SELECT m.ledger_id, m.pc, NULL::VARCHAR AS ps, m.month, k.key,
         coalesce((SELECT sum(measure) FROM r WHERE r.ledger_id = m.ledger_id AND r.month = m.month
                   AND r.category = m.pc AND r.subcategory = k.key), 0.0) AS amount
  FROM (SELECT DISTINCT ledger_id, category AS pc, month FROM r) m
  JOIN (SELECT DISTINCT ledger_id, category AS pc, subcategory AS key FROM r) k
    ON k.ledger_id = m.ledger_id AND k.pc = m.pc),
g3 AS (
  SELECT m.ledger_id, m.pc, m.ps, m.month, k.key,
         coalesce((SELECT sum(measure) FROM r WHERE r.ledger_id = m.ledger_id AND r.month = m.month
                   AND r.category = m.pc AND r.subcategory = m.ps AND r.subsubcategory = k.key), 0.0) AS amount
  FROM (SELECT DISTINCT ledger_id, category AS pc, subcategory AS ps, month FROM r) m
  JOIN (SELECT DISTINCT ledger_id, category AS pc, subcategory AS ps, subsubcategory AS key FROM r) k
    ON k.ledger_id = m.ledger_id AND k.pc = m.pc AND k.ps = m.ps)
SELECT ledger_id, 1 AS level, pc AS parent_category, ps AS parent_subcategory, month, key, sum(amount) AS amount
FROM g1 GROUP BY GROUPING SETS ((ledger_id, pc, ps, month, key), (ledger_id, pc, ps, month),
                                (ledger_id, pc, ps, key), (ledger_id, pc, ps))
UNION ALL
SELECT ledger_id, 2, pc, ps, month, key, sum(amount)
FROM g2 GROUP BY GROUPING SETS ((ledger_id, pc, ps, month, key), (ledger_id, pc, ps, month),
                                (ledger_id, pc, ps, key), (ledger_id, pc, ps))
UNION ALL
SELECT ledger_id, 3, pc, ps, month, key, sum(amount)
FROM g3 GROUP BY GROUPING SETS ((ledger_id, pc, ps, month, key), (ledger_id, pc, ps, month),
                                (ledger_id, pc, ps, key), (ledger_id, pc, ps))
"""

DISTINCT_CATEGORIES_SQL = f"""WITH {POSTED_EXPENSES_CTE},
f AS (SELECT ledger_id, category, min({_MONTH}) AS fm FROM posted_expenses GROUP BY ALL),
s AS (SELECT f.ledger_id, f.category, f.fm, min(p.seq) AS fs
      FROM f JOIN posted_expenses p ON p.ledger_id = f.ledger_id AND p.category = f.category
       AND CAST(date_trunc('month', p.date) AS DATE) = f.fm
      GROUP BY ALL)
SELECT ledger_id, category,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY category) AS INTEGER) AS sorted_rank,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY fm, fs, category) AS INTEGER) AS first_seen_rank
FROM s
"""

DISTINCT_SUBCATEGORIES_SQL = f"""WITH {POSTED_EXPENSES_CTE}
SELECT ledger_id, subcategory,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY subcategory) AS INTEGER) AS sorted_rank
FROM (SELECT DISTINCT ledger_id, subcategory FROM posted_expenses)
"""

EXPENSE_SHARE_SQL = f"""WITH {POSTED_EXPENSES_CTE},
s AS (SELECT ledger_id, category AS key, sum(amount_eur) AS amount FROM posted_expenses GROUP BY ALL),
t AS (SELECT ledger_id, sum(amount) AS total FROM s GROUP BY ALL)
SELECT s.ledger_id, s.key, s.amount, CASE WHEN t.total <> 0 THEN 100.0 * s.amount / t.total END AS share_pct
FROM s JOIN t USING (ledger_id)
"""

SPENDING_SHARE_REPORT_SQL = f"""WITH {POSTED_EXPENSES_CTE},
l1 AS (SELECT ledger_id, category, sum(amount_eur) AS amount FROM posted_expenses GROUP BY ALL),
l2 AS (SELECT ledger_id, category, subcategory, sum(amount_eur) AS amount FROM posted_expenses GROUP BY ALL),
l3 AS (SELECT ledger_id, category, subcategory, subsubcategory, sum(amount_eur) AS amount
       FROM posted_expenses GROUP BY ALL),
t AS (SELECT ledger_id, sum(amount) AS total FROM l1 GROUP BY ALL)
SELECT l1.ledger_id, 1 AS level, l1.category, NULL::VARCHAR AS subcategory, NULL::VARCHAR AS subsubcategory,
       l1.amount, CASE WHEN t.total <> 0 THEN 100.0 * l1.amount / t.total END AS share_pct
FROM l1 JOIN t USING (ledger_id)
UNION ALL
SELECT l2.ledger_id, 2, l2.category, l2.subcategory, NULL, l2.amount,
       CASE WHEN l1.amount <> 0 THEN 100.0 * l2.amount / l1.amount END
FROM l2 JOIN l1 ON l1.ledger_id = l2.ledger_id AND l1.category = l2.category
UNION ALL
SELECT l3.ledger_id, 3, l3.category, l3.subcategory, l3.subsubcategory, l3.amount,
       CASE WHEN l2.amount <> 0 THEN 100.0 * l3.amount / l2.amount END
FROM l3 JOIN l2 ON l2.ledger_id = l3.ledger_id AND l2.category = l3.category AND l2.subcategory = l3.subcategory
"""

INVESTMENT_SHARE_SQL = f"""WITH {POSTED_INVESTMENTS_CTE},
s AS (SELECT ledger_id, category, sum(amount) AS amount FROM posted_investments
      WHERE type = 'Investment' GROUP BY ALL),
t AS (SELECT ledger_id, sum(amount) AS total FROM s GROUP BY ALL)
SELECT s.ledger_id, s.category, s.amount, CASE WHEN t.total <> 0 THEN 100.0 * s.amount / t.total END AS share_pct
FROM s JOIN t USING (ledger_id)
"""

FILL_DAYS_SQL = f"""WITH {POSTED_EXPENSES_CTE},
days AS (SELECT ledger_id, {_days('m')} AS day
         FROM (SELECT DISTINCT ledger_id, {_MONTH} AS m FROM posted_expenses)),
counts AS (SELECT ledger_id, date AS day, count(*) AS n FROM posted_expenses GROUP BY ALL)
SELECT d.ledger_id, d.day, coalesce(c.n, 0) AS expenses
FROM days d LEFT JOIN counts c USING (ledger_id, day)
"""

DAILY_TOTALS_ALL_MONTHS_SQL = f"""WITH {POSTED_EXPENSES_CTE},
days AS (SELECT ledger_id, {_days('m')} AS day
         FROM (SELECT DISTINCT ledger_id, {_MONTH} AS m FROM posted_expenses)),
sums AS (SELECT ledger_id, date AS day, sum(amount_eur) AS total FROM posted_expenses GROUP BY ALL)
SELECT d.ledger_id, d.day, isodow(d.day) >= 6 AS is_weekend, coalesce(s.total, 0.0) AS total
FROM days d LEFT JOIN sums s USING (ledger_id, day)
"""

_FEB_2024 = "date >= DATE '2024-02-01' AND date <= DATE '2024-02-29'"

DAILY_TOTALS_SQL = f"""WITH {POSTED_EXPENSES_CTE},
kept AS (SELECT * FROM posted_expenses WHERE {_FEB_2024}),
days AS (SELECT ledger_id, {_days("DATE '2024-02-01'")} AS day FROM (SELECT DISTINCT ledger_id FROM kept)),
sums AS (SELECT ledger_id, date AS day, sum(amount_eur) AS total FROM kept GROUP BY ALL)
SELECT d.ledger_id, d.day, strftime(d.day, '%d.%a') AS day_label, isodow(d.day) >= 6 AS is_weekend,
       coalesce(s.total, 0.0) AS total
FROM days d LEFT JOIN sums s USING (ledger_id, day)
"""


def _day_grid(where: str, key: str) -> str:
    """Day x key cells of February 2024 for the filtered expenses, zero-filled."""
    return f"""WITH {POSTED_EXPENSES_CTE},
kept AS (SELECT * FROM posted_expenses WHERE {_FEB_2024} AND {where}),
keys AS (SELECT DISTINCT ledger_id, {key} AS key FROM kept),
days AS (SELECT ledger_id, key, {_days("DATE '2024-02-01'")} AS day FROM keys),
sums AS (SELECT ledger_id, date AS day, {key} AS key, sum(amount_eur) AS amount FROM kept GROUP BY ALL)
SELECT d.ledger_id, d.day, d.key AS {key}, coalesce(s.amount, 0.0) AS amount
FROM days d LEFT JOIN sums s ON s.ledger_id = d.ledger_id AND s.day = d.day AND s.key = d.key
"""


DAILY_BY_CATEGORY_SQL = _day_grid("TRUE", "category")
DAILY_BY_SUBCATEGORY_SQL = _day_grid("category = 'Food'", "subcategory")
DAILY_BY_SUBSUBCATEGORY_SQL = _day_grid("category = 'Food' AND subcategory = 'Groceries'", "subsubcategory")

DAILY_DRILLDOWN_REPORT_SQL = f"""WITH {POSTED_EXPENSES_CTE},
r AS (SELECT ledger_id, {_MONTH} AS month, date AS day, category, amount_eur FROM posted_expenses),
keys AS (SELECT DISTINCT ledger_id, month, category FROM r),
grid AS (SELECT ledger_id, month, category, {_days('month')} AS day FROM keys),
sums AS (SELECT ledger_id, month, day, category, sum(amount_eur) AS amount FROM r GROUP BY ALL),
cells AS (SELECT g.ledger_id, g.month, g.day, g.category, coalesce(s.amount, 0.0) AS amount
          FROM grid g LEFT JOIN sums s USING (ledger_id, month, day, category))
SELECT ledger_id, month, day, category,
       CASE WHEN day IS NOT NULL THEN strftime(day, '%d.%a') END AS day_label,
       CASE WHEN day IS NOT NULL THEN isodow(day) = 6 END AS is_saturday,
       sum(amount) AS amount
FROM cells
GROUP BY GROUPING SETS ((ledger_id, month, day, category), (ledger_id, month, day),
                        (ledger_id, month, category), (ledger_id, month))
"""


def _listing(inv_type: str) -> str:
    return f"""WITH {POSTED_INVESTMENTS_CTE}
SELECT ledger_id, seq, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY seq) AS INTEGER) AS ordinal,
       strftime(date, '%Y-%m') AS month_label, category, amount, description
FROM posted_investments WHERE type = '{inv_type}'
"""


LIST_INVESTMENTS_SQL = _listing("Investment")
LIST_RETURNS_SQL = _listing("Return")

LOAN_BALANCES_SQL = f"""WITH {POSTED_INVESTMENTS_CTE},
loans AS (SELECT * FROM posted_investments WHERE category = 'Karje hasana' AND name IS NOT NULL),
firsts AS (SELECT ledger_id, name, date AS first_date, address
           FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, name ORDER BY seq, entry_id) AS rn FROM loans)
           WHERE rn = 1),
sums AS (SELECT ledger_id, name,
                coalesce(sum(amount) FILTER (WHERE type = 'Investment'), 0.0) AS given,
                coalesce(sum(amount) FILTER (WHERE type = 'Return'), 0.0) AS returned
         FROM loans GROUP BY ALL)
SELECT f.ledger_id, f.name, f.first_date, f.address, s.given, s.returned, s.given - s.returned AS owed
FROM firsts f JOIN sums s USING (ledger_id, name)
"""

INVESTMENT_PIVOT_SQL = f"""WITH {POSTED_INVESTMENTS_CTE},
r AS (SELECT ledger_id, {_MONTH} AS month, category, amount FROM posted_investments
      WHERE type IN ('Investment', 'Return')),
months AS (SELECT DISTINCT ledger_id, month FROM r),
keys AS (SELECT DISTINCT ledger_id, category FROM r WHERE category IS NOT NULL),
sums AS (SELECT ledger_id, month, category, sum(amount) AS amount FROM r GROUP BY ALL),
cells AS (SELECT m.ledger_id, m.month, k.category, coalesce(s.amount, 0.0) AS amount
          FROM months m JOIN keys k USING (ledger_id) LEFT JOIN sums s USING (ledger_id, month, category))
SELECT * FROM cells
UNION ALL
SELECT ledger_id, month, NULL, sum(amount) FROM r GROUP BY ledger_id, month
"""
