"""Plain SQL statements of what the posting, cash-flow and wallet jobs compute.

They are written for DuckDB over the raw tables registered as views under
their table names, and state each result the straightforward way (one
measure at a time, outer joins, no shared flow table).  The tests run them
beside the Spark jobs as an independent second computation.
"""

# Text of a valid entry date: yyyy-M-d with one- or two-digit month and day.
_DATE = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
         "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END")


def _finite(col: str) -> str:
    return f"{col} IS NOT NULL AND NOT isnan({col}) AND NOT isinf({col})"


POSTED_EXPENSES_CTE = f"""
posted_expenses AS (
  SELECT entry_id, ledger_id, seq, region, category,
         coalesce(subcategory, '') AS subcategory,
         CASE WHEN subsubcategory IS NULL OR subsubcategory = 'NaN' THEN '' ELSE subsubcategory END AS subsubcategory,
         amount_local,
         CASE WHEN region = 'GER' THEN 1.0 ELSE r END AS rate,
         CASE WHEN region = 'GER' THEN amount_local
              WHEN r > 0 AND NOT isnan(r) THEN amount_local / r
              ELSE 0.0 END AS amount_eur,
         d AS date, CAST(year(d) AS INTEGER) AS year
  FROM (SELECT *, CASE WHEN rate IS NULL OR rate = 0 THEN 140.0 ELSE rate END AS r, {_DATE} AS d
        FROM (SELECT DISTINCT ON (entry_id) * FROM expense_entries) e) x
  WHERE {_finite('amount_local')} AND d IS NOT NULL AND category IS NOT NULL AND category <> ''
)"""

POSTED_INCOME_CTE = f"""
posted_income AS (
  SELECT entry_id, ledger_id, seq, source, amount, coalesce(type, 'EUR') AS type,
         d AS date, CAST(year(d) AS INTEGER) AS year
  FROM (SELECT *, {_DATE} AS d FROM (SELECT DISTINCT ON (entry_id) * FROM income_entries) i) x
  WHERE {_finite('amount')} AND d IS NOT NULL
)"""

POSTED_INVESTMENTS_CTE = f"""
posted_investments AS (
  SELECT entry_id, ledger_id, seq, type, category, amount,
         regexp_replace(description, '^\\s+|\\s+$', '', 'g') AS description,
         CASE WHEN category = 'Karje hasana' THEN name END AS name,
         CASE WHEN category = 'Karje hasana' THEN address END AS address,
         d AS date, CAST(year(d) AS INTEGER) AS year
  FROM (SELECT *, {_DATE} AS d FROM (SELECT DISTINCT ON (entry_id) * FROM investment_entries) v) x
  WHERE {_finite('amount')} AND d IS NOT NULL
)"""

POSTED_DEPOSITS_CTE = f"""
posted_deposits AS (
  SELECT entry_id, ledger_id, seq, amount_tk, CAST(timezone('UTC', entered_at) AS DATE) AS entered_date
  FROM (SELECT DISTINCT ON (entry_id) * FROM deposit_entries) d
  WHERE {_finite('amount_tk')}
)"""

POSTED_CTES = ",".join([POSTED_EXPENSES_CTE, POSTED_INCOME_CTE, POSTED_INVESTMENTS_CTE, POSTED_DEPOSITS_CTE])

POST_EXPENSES_SQL = f"WITH {POSTED_EXPENSES_CTE} SELECT * FROM posted_expenses"
POST_INCOME_SQL = f"WITH {POSTED_INCOME_CTE} SELECT * FROM posted_income"
POST_INVESTMENTS_SQL = f"WITH {POSTED_INVESTMENTS_CTE} SELECT * FROM posted_investments"
POST_DEPOSITS_SQL = f"WITH {POSTED_DEPOSITS_CTE} SELECT * FROM posted_deposits"


def _reason(amount: str, dated: bool, category: bool) -> str:
    parts = [f"WHEN {amount} IS NULL THEN 'missing_amount'",
             f"WHEN isnan({amount}) OR isinf({amount}) THEN 'bad_amount'"]
    if dated:
        parts += ["WHEN date IS NULL OR date = '' THEN 'missing_date'",
                  f"WHEN ({_DATE}) IS NULL THEN 'bad_date'"]
    if category:
        parts.append("WHEN category IS NULL OR category = '' THEN 'missing_category'")
    return "CASE " + " ".join(parts) + " END"


VALIDATE_RECORDS_SQL = f"""
SELECT 'income' AS kind, entry_id, ledger_id, {_reason('amount', True, False)} AS reject_reason
FROM (SELECT DISTINCT ON (entry_id) * FROM income_entries) a
UNION ALL
SELECT 'expense', entry_id, ledger_id, {_reason('amount_local', True, True)}
FROM (SELECT DISTINCT ON (entry_id) * FROM expense_entries) b
UNION ALL
SELECT 'investment', entry_id, ledger_id, {_reason('amount', True, False)}
FROM (SELECT DISTINCT ON (entry_id) * FROM investment_entries) c
UNION ALL
SELECT 'deposit', entry_id, ledger_id, {_reason('amount_tk', False, False)}
FROM (SELECT DISTINCT ON (entry_id) * FROM deposit_entries) d
"""

# The five monthly measures, each on its own.
MEASURE_CTES = POSTED_CTES + """,
m_income AS (SELECT ledger_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS income
             FROM posted_income GROUP BY ALL),
m_ger AS (SELECT ledger_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount_eur) AS ger_exp
          FROM posted_expenses WHERE region = 'GER' GROUP BY ALL),
m_bd AS (SELECT ledger_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount_local) AS bd_exp_tk
         FROM posted_expenses WHERE region = 'BD' GROUP BY ALL),
m_inv AS (SELECT ledger_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS investments
          FROM posted_investments WHERE type = 'Investment' GROUP BY ALL),
m_ret AS (SELECT ledger_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS returns
          FROM posted_investments WHERE type = 'Return' GROUP BY ALL),
m_active AS (SELECT ledger_id, month FROM m_income UNION SELECT ledger_id, month FROM m_ger
             UNION SELECT ledger_id, month FROM m_bd UNION SELECT ledger_id, month FROM m_inv
             UNION SELECT ledger_id, month FROM m_ret),
m_aligned AS (
  SELECT a.ledger_id, a.month,
         coalesce(i.income, 0) AS income, coalesce(g.ger_exp, 0) AS ger_exp, coalesce(b.bd_exp_tk, 0) AS bd_exp_tk,
         coalesce(v.investments, 0) AS investments, coalesce(r.returns, 0) AS returns
  FROM m_active a
  LEFT JOIN m_income i USING (ledger_id, month) LEFT JOIN m_ger g USING (ledger_id, month)
  LEFT JOIN m_bd b USING (ledger_id, month) LEFT JOIN m_inv v USING (ledger_id, month)
  LEFT JOIN m_ret r USING (ledger_id, month)),
m_summary AS (
  SELECT ledger_id, month, income, ger_exp, bd_exp_tk, bd_exp_tk / 140.0 AS bd_exp_eur,
         returns - investments AS net_inv,
         income - ger_exp - bd_exp_tk / 140.0 - (returns - investments) AS balance,
         income - ger_exp - bd_exp_tk / 140.0 + (returns - investments) AS cash_balance
  FROM m_aligned),
m_totals AS (
  SELECT s.ledger_id, 'TOTAL' AS row_kind, count(t.month) AS months,
         coalesce(sum(t.income), 0) AS income, coalesce(sum(t.ger_exp), 0) AS ger_exp,
         coalesce(sum(t.bd_exp_tk), 0) AS bd_exp_tk, coalesce(sum(t.bd_exp_eur), 0) AS bd_exp_eur,
         coalesce(sum(t.net_inv), 0) AS net_inv, coalesce(sum(t.balance), 0) AS balance,
         coalesce(sum(t.cash_balance), 0) AS cash_balance
  FROM ledger_settings s LEFT JOIN m_summary t USING (ledger_id) GROUP BY s.ledger_id)
"""

MONTHLY_INCOME_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_income"
MONTHLY_GER_EXPENSES_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_ger"
MONTHLY_BD_EXPENSES_LOCAL_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_bd"
MONTHLY_BD_EXPENSES_EUR_SQL = f"WITH {MEASURE_CTES} SELECT ledger_id, month, bd_exp_tk / 140.0 AS bd_exp_eur FROM m_bd"
MONTHLY_INVESTMENTS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_inv"
MONTHLY_RETURNS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_ret"
ACTIVE_MONTHS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_active"
ALIGN_MONTHS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_aligned"
MONTHLY_SUMMARY_SQL = f"WITH {MEASURE_CTES} SELECT * FROM m_summary"

SUMMARY_TOTALS_SQL = f"""WITH {MEASURE_CTES}
SELECT * FROM m_totals
UNION ALL
SELECT ledger_id, 'AVERAGE', months, income / months, ger_exp / months, bd_exp_tk / months,
       bd_exp_eur / months, net_inv / months, balance / months, cash_balance / months
FROM m_totals WHERE months > 0
"""

MONTHLY_SUMMARY_REPORT_SQL = f"""WITH {MEASURE_CTES},
rows AS (
  SELECT ledger_id, 'MONTH' AS row_kind, month, 0 AS k, income, ger_exp, bd_exp_tk, bd_exp_eur, net_inv,
         balance, cash_balance FROM m_summary
  UNION ALL
  SELECT ledger_id, 'TOTAL', NULL, 1, income, ger_exp, bd_exp_tk, bd_exp_eur, net_inv, balance, cash_balance
  FROM m_totals
  UNION ALL
  SELECT ledger_id, 'AVERAGE', NULL, 2, income / months, ger_exp / months, bd_exp_tk / months, bd_exp_eur / months,
         net_inv / months, balance / months, cash_balance / months FROM m_totals WHERE months > 0)
SELECT ledger_id, row_kind, month,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY k, month) AS INTEGER) AS ordinal,
       income, ger_exp, bd_exp_tk, bd_exp_eur, net_inv, balance, cash_balance
FROM rows
"""


def _money(col: str) -> str:
    return f"CAST(round(CAST({col} AS DECIMAL(38,6)), 2) AS DECIMAL(38,2))::VARCHAR AS {col}_text"


FORMAT_REPORT_AMOUNTS_SQL = f"""WITH r AS ({MONTHLY_SUMMARY_REPORT_SQL})
SELECT ledger_id, row_kind, month,
       CASE WHEN row_kind = 'MONTH' THEN strftime(month, '%B %Y') ELSE row_kind END AS label,
       {_money('income')}, {_money('ger_exp')}, {_money('bd_exp_tk')}, {_money('bd_exp_eur')},
       {_money('net_inv')}, {_money('balance')}, {_money('cash_balance')}
FROM r
"""

TOTAL_BALANCE_SQL = f"""WITH {MEASURE_CTES}
SELECT s.ledger_id, coalesce(s.initial_balance_eur, 0) + t.balance AS total_balance
FROM ledger_settings s JOIN m_totals t USING (ledger_id)
"""

ACTIVE_YEARS_CTE = POSTED_CTES + """,
years AS (SELECT ledger_id, year FROM posted_income UNION SELECT ledger_id, year FROM posted_expenses
          UNION SELECT ledger_id, year FROM posted_investments),
active_years AS (SELECT s.ledger_id, CAST(coalesce(y.year, 2026) AS INTEGER) AS year
                 FROM ledger_settings s LEFT JOIN years y USING (ledger_id))
"""

ACTIVE_YEARS_SQL = f"WITH {ACTIVE_YEARS_CTE} SELECT * FROM active_years"

TOTAL_BALANCE_BY_YEAR_SQL = f"""WITH {MEASURE_CTES},
{ACTIVE_YEARS_CTE.replace(POSTED_CTES + ',', '')}
SELECT a.ledger_id, a.year,
       coalesce(s.initial_balance_eur, 0)
       + coalesce((SELECT sum(m.balance) FROM m_summary m
                   WHERE m.ledger_id = a.ledger_id AND year(m.month) = a.year), 0) AS total_balance
FROM active_years a JOIN ledger_settings s USING (ledger_id)
"""

MONTHLY_TREND_SQL = f"""WITH {MEASURE_CTES}
SELECT i.ledger_id, i.month, i.income, g.ger_exp, b.bd_exp_tk / 140.0 AS bd_exp_eur, v.investments, r.returns
FROM m_income i
LEFT JOIN m_ger g USING (ledger_id, month) LEFT JOIN m_bd b USING (ledger_id, month)
LEFT JOIN m_inv v USING (ledger_id, month) LEFT JOIN m_ret r USING (ledger_id, month)
"""

BD_CONVERSION_GAP_SQL = f"""WITH {POSTED_EXPENSES_CTE}
SELECT ledger_id, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(amount_local) / 140.0 AS bd_exp_fixed, sum(amount_eur) AS bd_exp_rows,
       sum(amount_local) / 140.0 - sum(amount_eur) AS gap
FROM posted_expenses WHERE region = 'BD' GROUP BY ALL
"""

WALLETS_CTE = POSTED_CTES + """,
wallets AS (
  SELECT s.ledger_id,
         coalesce((SELECT sum(amount) FROM posted_income i WHERE i.ledger_id = s.ledger_id), 0)
         - coalesce((SELECT sum(amount_local) FROM posted_expenses e
                     WHERE e.ledger_id = s.ledger_id AND e.region IS DISTINCT FROM 'BD'), 0)
         - coalesce((SELECT sum(amount) FROM posted_investments v WHERE v.ledger_id = s.ledger_id), 0)
           AS wallet_eur,
         coalesce((SELECT sum(amount) FROM posted_income i WHERE i.ledger_id = s.ledger_id), 0)
         - coalesce((SELECT sum(amount_local) FROM posted_expenses e
                     WHERE e.ledger_id = s.ledger_id AND e.region IS DISTINCT FROM 'BD'), 0)
         - coalesce((SELECT sum(amount) FROM posted_investments v
                     WHERE v.ledger_id = s.ledger_id AND v.type IS DISTINCT FROM 'Return'), 0)
         + coalesce((SELECT sum(amount) FROM posted_investments v
                     WHERE v.ledger_id = s.ledger_id AND v.type = 'Return'), 0) AS cash_wallet_eur,
         coalesce((SELECT sum(amount_tk) FROM posted_deposits d WHERE d.ledger_id = s.ledger_id), 0)
         - coalesce((SELECT sum(amount_local) FROM posted_expenses e
                     WHERE e.ledger_id = s.ledger_id AND e.region = 'BD'), 0) AS wallet_bd
  FROM ledger_settings s)
"""

WALLET_BALANCES_SQL = f"WITH {WALLETS_CTE} SELECT * FROM wallets"

BD_WALLET_IN_EUR_SQL = f"WITH {WALLETS_CTE} SELECT ledger_id, wallet_bd, wallet_bd / 140.0 AS wallet_bd_eur FROM wallets"

WALLET_OFFSETS_SQL = f"""WITH {WALLETS_CTE}
SELECT s.ledger_id, s.current_balance_eur - w.wallet_eur AS eur_offset,
       s.current_balance_bd - w.wallet_bd AS bd_offset
FROM ledger_settings s JOIN wallets w USING (ledger_id)
"""

WITH_CALENDAR_SQL = f"""WITH {POSTED_EXPENSES_CTE}
SELECT entry_id, CAST(date_trunc('month', date) AS DATE) AS month, year,
       CAST(month(date) AS INTEGER) AS month_num, CAST(day(date) AS INTEGER) AS day,
       strftime(date, '%B %Y') AS month_label, strftime(date, '%d.%a') AS day_label,
       isodow(date) >= 6 AS is_weekend
FROM posted_expenses
"""

POST_ENTRY_BATCHES_SQL = f"""WITH checks AS ({VALIDATE_RECORDS_SQL}),
ledgers AS (SELECT DISTINCT ledger_id FROM checks),
kinds(kind) AS (VALUES ('income'), ('expense'), ('investment'), ('deposit'))
SELECT l.ledger_id, k.kind,
       count(c.entry_id) FILTER (WHERE c.reject_reason IS NULL) AS accepted,
       count(c.reject_reason) AS rejected
FROM ledgers l CROSS JOIN kinds k
LEFT JOIN checks c ON c.ledger_id = l.ledger_id AND c.kind = k.kind
GROUP BY l.ledger_id, k.kind
"""

YEARLY_SUMMARY_SQL = f"""WITH {MEASURE_CTES}
SELECT ledger_id, CAST(year(month) AS INTEGER) AS year, count(*) AS months,
       sum(income) AS income, sum(ger_exp) AS ger_exp, sum(bd_exp_tk) AS bd_exp_tk, sum(bd_exp_eur) AS bd_exp_eur,
       sum(net_inv) AS net_inv, sum(balance) AS balance, sum(cash_balance) AS cash_balance,
       sum(balance) / count(*) AS average_balance
FROM m_summary GROUP BY ALL
"""
