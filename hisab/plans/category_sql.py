"""Plain SQL statements of what the category jobs compute (DuckDB, default parameters)."""

from hisab.plans.cashflow_sql import POSTED_EXPENSES_CTE

FLATTEN_CATEGORIES_SQL = """
WITH defaults(region, path) AS (VALUES
  ('GER', ['Food']), ('GER', ['Food', 'Groceries']), ('GER', ['Food', 'Restaurant']),
  ('GER', ['Transport']), ('GER', ['Transport', 'Fuel']), ('GER', ['Transport', 'Ticket']),
  ('BD', ['Food']), ('BD', ['Food', 'Bazar']), ('BD', ['Food', 'Outside']),
  ('BD', ['Transport']), ('BD', ['Transport', 'Rickshaw']), ('BD', ['Transport', 'CNG'])),
n AS (SELECT ledger_id, region, path FROM category_nodes
      UNION SELECT s.ledger_id, d.region, d.path FROM ledger_settings s, defaults d)
SELECT ledger_id, region, path, CAST(len(path) AS INTEGER) AS depth, path[len(path)] AS name,
       path[1:len(path) - 1] AS parent,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY region, path) AS INTEGER) AS rank
FROM n
"""

CATEGORY_CHILDREN_SQL = """
SELECT ledger_id, path[2] AS name,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY path[2]) AS INTEGER) AS ordinal
FROM category_nodes WHERE region = 'GER' AND len(path) = 2 AND path[1] = 'Food'
"""

_OWN_PATHS = f"""WITH {POSTED_EXPENSES_CTE},
own AS (
  SELECT entry_id, ledger_id, region, amount_eur, [category] AS path, 1 AS depth FROM posted_expenses
  UNION ALL
  SELECT entry_id, ledger_id, region, amount_eur, [category, subcategory], 2 FROM posted_expenses
  WHERE subcategory <> ''
  UNION ALL
  SELECT entry_id, ledger_id, region, amount_eur, [category, subcategory, subsubcategory], 3 FROM posted_expenses
  WHERE subcategory <> '' AND subsubcategory <> '')
"""

OBSERVED_CATEGORY_PATHS_SQL = _OWN_PATHS + """
SELECT ledger_id, region, path, count(*) AS expenses FROM own GROUP BY ALL
"""

CATEGORY_TREE_GAPS_SQL = _OWN_PATHS + """,
deepest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY depth DESC) AS rn FROM own)
            WHERE rn = 1)
SELECT d.ledger_id, d.region, d.path, count(*) AS expenses, sum(d.amount_eur) AS amount_eur
FROM deepest d
WHERE NOT EXISTS (SELECT 1 FROM category_nodes c
                  WHERE c.ledger_id = d.ledger_id AND c.region = d.region AND c.path = d.path)
GROUP BY ALL
"""
