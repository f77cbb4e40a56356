"""DuckDB SQL stating what the ledger queries return, over the source tables
registered as views under their own names. The test suite runs each
statement and compares it with the Spark query of the same name. The SQL is
written independently of the Spark plans (turnover as two sums and a full
join; balances as explicit segments) so that the two check each other.
"""

from __future__ import annotations

# Turnover amounts for 2018-01-01..2018-03-31 per day and account known to
# the snapshot table, with the account's latest snapshot currency.
_TURNOVER_AMOUNTS = """
p AS (SELECT * FROM gl_postings WHERE oper_date BETWEEN {lo} AND {hi}),
cr AS (SELECT oper_date AS on_date, credit_account_rk AS account_rk, sum(credit_amount) AS amt
       FROM p GROUP BY 1, 2),
db AS (SELECT oper_date AS on_date, debet_account_rk AS account_rk, sum(debet_amount) AS amt
       FROM p GROUP BY 1, 2),
snap_cur AS (SELECT account_rk, currency_rk FROM (
       SELECT account_rk, currency_rk,
              row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) AS rn
       FROM acct_balance) WHERE rn = 1),
amounts AS (
  SELECT coalesce(cr.on_date, db.on_date) AS on_date, coalesce(cr.account_rk, db.account_rk) AS account_rk,
         CAST(coalesce(cr.amt, 0) AS DECIMAL(23,8)) AS credit_amount,
         CAST(coalesce(db.amt, 0) AS DECIMAL(23,8)) AS debet_amount
  FROM cr FULL OUTER JOIN db ON cr.on_date = db.on_date AND cr.account_rk = db.account_rk),
known AS (SELECT a.*, s.currency_rk FROM amounts a JOIN snap_cur s USING (account_rk))
"""

_DAYS = """
days AS (SELECT CAST(d AS DATE) AS d FROM range({lo}, {hi} + 1, INTERVAL 1 DAY) t(d))
"""

# Rate in force per currency and day of the window; latest start wins.
_RATE_IN_FORCE = """
rate_day AS (SELECT d AS on_date, currency_rk, reduced_cource FROM (
  SELECT days.d, r.currency_rk, r.reduced_cource,
         row_number() OVER (PARTITION BY r.currency_rk, days.d
                            ORDER BY r.data_actual_date DESC, r.reduced_cource DESC) AS rn
  FROM days JOIN fx_rates r
    ON r.data_actual_date <= days.d AND (r.data_actual_end_date IS NULL OR days.d < r.data_actual_end_date))
  WHERE rn = 1)
"""


def _rub(col: str, rate: str) -> str:
    return f"CAST(round({col} * CAST(coalesce({rate}, 1) AS DECIMAL(14,8)), 8) AS DECIMAL(23,8))"


def _turnover_sql(lo: str, hi: str, policy: str) -> str:
    if policy == "exact":
        rate_cte = ",\nrate_day AS (SELECT DISTINCT data_actual_date AS on_date, currency_rk, reduced_cource FROM fx_rates)"
    else:
        rate_cte = "," + _DAYS + "," + _RATE_IN_FORCE
    return ("WITH " + _TURNOVER_AMOUNTS + rate_cte + f"""
SELECT k.on_date, k.account_rk,
       k.credit_amount, {_rub('k.credit_amount', 'r.reduced_cource')} AS credit_amount_rub,
       k.debet_amount, {_rub('k.debet_amount', 'r.reduced_cource')} AS debet_amount_rub
FROM known k LEFT JOIN rate_day r ON r.currency_rk = k.currency_rk AND r.on_date = k.on_date
""").format(lo=lo, hi=hi)


SPAN_LO, SPAN_HI = "DATE '2018-01-01'", "DATE '2018-03-31'"

TURNOVER_RANGE_SQL = _turnover_sql(SPAN_LO, SPAN_HI, "exact")
TURNOVER_DAY_SQL = _turnover_sql("DATE '2018-01-15'", "DATE '2018-01-15'", "exact")
TURNOVER_AS_OF_SQL = _turnover_sql(SPAN_LO, SPAN_HI, "as_of")

SEED_SQL = """
WITH r AS (SELECT currency_rk, reduced_cource FROM (
  SELECT currency_rk, reduced_cource,
         row_number() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC, reduced_cource DESC) AS rn
  FROM fx_rates
  WHERE data_actual_date <= DATE '2017-12-31'
    AND (data_actual_end_date IS NULL OR DATE '2017-12-31' < data_actual_end_date)) WHERE rn = 1)
SELECT b.on_date, b.account_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS balance_out,
       """ + _rub("b.balance_out", "r.reduced_cource") + """ AS balance_out_rub
FROM acct_balance b LEFT JOIN r ON r.currency_rk = b.currency_rk
WHERE b.on_date = DATE '2017-12-31'
"""


def _balance_body(lo: str, hi: str) -> str:
    """CTEs ending in ``bal(on_date, account_rk, currency_rk, balance_out)``."""
    return (_TURNOVER_AMOUNTS + "," + _DAYS + "," + _RATE_IN_FORCE + """,
av AS (SELECT d AS on_date, account_rk, char_type, currency_rk FROM (
  SELECT days.d, v.account_rk, v.char_type, v.currency_rk,
         row_number() OVER (PARTITION BY v.account_rk, days.d ORDER BY v.data_actual_date DESC) AS rn
  FROM days JOIN acct_versions v ON v.data_actual_date <= days.d AND days.d <= v.data_actual_end_date)
  WHERE rn = 1),
seed AS (SELECT account_rk, balance_out FROM acct_balance WHERE on_date = {lo} - 1),
step AS (
  SELECT av.on_date, av.account_rk, av.currency_rk, av.char_type IN ('А', 'П') AS kt,
         CASE av.char_type
           WHEN 'А' THEN coalesce(k.debet_amount, 0) - coalesce(k.credit_amount, 0)
           WHEN 'П' THEN coalesce(k.credit_amount, 0) - coalesce(k.debet_amount, 0)
           ELSE 0 END
         + CASE WHEN av.on_date = {lo} AND av.char_type IN ('А', 'П') THEN coalesce(s.balance_out, 0) ELSE 0 END
           AS amt
  FROM av LEFT JOIN known k ON k.account_rk = av.account_rk AND k.on_date = av.on_date
          LEFT JOIN seed s ON s.account_rk = av.account_rk),
marked AS (
  SELECT *, CASE WHEN lag(on_date) OVER w IS NULL OR on_date - lag(on_date) OVER w <> 1
                      OR NOT lag(kt) OVER w OR NOT kt THEN 1 ELSE 0 END AS brk
  FROM step WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)),
segs AS (SELECT *, sum(brk) OVER (PARTITION BY account_rk ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS g
         FROM marked),
bal AS (
  SELECT on_date, account_rk, currency_rk,
         CAST(CASE WHEN kt THEN sum(amt) OVER (PARTITION BY account_rk, g ORDER BY on_date ROWS UNBOUNDED PRECEDING)
                   ELSE 0 END AS DECIMAL(23,8)) AS balance_out
  FROM segs)
""").format(lo=lo, hi=hi)


BALANCE_RANGE_SQL = "WITH " + _balance_body(SPAN_LO, SPAN_HI) + f"""
SELECT b.on_date, b.account_rk, b.balance_out, {_rub('b.balance_out', 'r.reduced_cource')} AS balance_out_rub
FROM bal b LEFT JOIN rate_day r ON r.currency_rk = b.currency_rk AND r.on_date = b.on_date
"""

BALANCE_DAY_SQL = BALANCE_RANGE_SQL.replace("SELECT b.on_date, b.account_rk, b.balance_out, CAST(round",
                                            "SELECT b.on_date, b.account_rk, b.balance_out, CAST(round", 1) \
    + "WHERE b.on_date = DATE '2018-01-01'"

BALANCE_FIXED_RATE_SQL = "WITH " + _balance_body(SPAN_LO, SPAN_HI) + f""",
fixed AS (SELECT currency_rk, reduced_cource FROM rate_day WHERE on_date = DATE '2018-01-02')
SELECT b.on_date, b.account_rk, b.balance_out, {_rub('b.balance_out', 'r.reduced_cource')} AS balance_out_rub
FROM bal b LEFT JOIN fixed r ON r.currency_rk = b.currency_rk
"""

_MEASURES = [f"{fam}_{split}" for fam in ("balance_in", "turn_deb", "turn_cre", "balance_out")
             for split in ("rub", "val", "total")]


def _form_101_sql(report_dates: list[str], hi_all: str) -> str:
    """Form 101 for each report date, from the balance and turnover marts of
    2018-01-01..``hi_all`` and the opening snapshots."""
    periods = " UNION ALL ".join(
        f"SELECT CAST(date_trunc('month', {r} - INTERVAL 1 MONTH) AS DATE) AS from_date, {r} - 1 AS to_date"
        for r in report_dates)
    sums = []
    for fam in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        sums.append(f"CAST(coalesce(sum(CASE WHEN code IN ('810', '643') THEN {fam} END), 0) AS DECIMAL(23,8)) AS {fam}_rub")
        sums.append(f"CAST(coalesce(sum(CASE WHEN code IS NOT NULL AND code NOT IN ('810', '643') THEN {fam} END), 0) AS DECIMAL(23,8)) AS {fam}_val")
        sums.append(f"CAST(coalesce(sum({fam}), 0) AS DECIMAL(23,8)) AS {fam}_total")
    cols = []
    for m in _MEASURES:
        cols += [m, f"CAST(round({m} * 0.001, 8) AS DECIMAL(23,8)) AS r_{m}"]
    return ("WITH " + _balance_body(SPAN_LO, hi_all) + ",\n" + f"""
bal_rub AS (
  SELECT b.on_date, b.account_rk, {_rub('b.balance_out', 'r.reduced_cource')} AS rub
  FROM bal b LEFT JOIN rate_day r ON r.currency_rk = b.currency_rk AND r.on_date = b.on_date
  UNION ALL
  SELECT b.on_date, b.account_rk, {_rub('b.balance_out', 'r.reduced_cource')}
  FROM acct_balance b LEFT JOIN (SELECT currency_rk, reduced_cource FROM (
      SELECT currency_rk, reduced_cource,
             row_number() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC, reduced_cource DESC) AS rn
      FROM fx_rates WHERE data_actual_date <= {SPAN_LO} - 1
        AND (data_actual_end_date IS NULL OR {SPAN_LO} - 1 < data_actual_end_date)) WHERE rn = 1) r
    ON r.currency_rk = b.currency_rk
  WHERE b.on_date = {SPAN_LO} - 1),
turn_rub AS (
  SELECT k.on_date, k.account_rk,
         {_rub('k.debet_amount', 'r.reduced_cource')} AS deb, {_rub('k.credit_amount', 'r.reduced_cource')} AS cre
  FROM known k LEFT JOIN (SELECT DISTINCT data_actual_date, currency_rk, reduced_cource FROM fx_rates) r
    ON r.currency_rk = k.currency_rk AND r.data_actual_date = k.on_date),
periods AS ({periods}),
acct AS (
  SELECT pr.from_date, pr.to_date, x.account_rk, x.account_number, x.char_type, x.currency_code FROM periods pr,
  LATERAL (SELECT * FROM (
     SELECT v.*, row_number() OVER (PARTITION BY v.account_rk
                                    ORDER BY (v.data_actual_date <= pr.to_date) DESC, v.data_actual_date DESC) AS rn
     FROM acct_versions v) WHERE rn = 1) x),
led AS (
  SELECT pr.to_date, y.ledger_key, y.chapter FROM periods pr,
  LATERAL (SELECT * FROM (
     SELECT CAST(l.ledger_account AS VARCHAR) AS ledger_key, l.chapter,
            row_number() OVER (PARTITION BY l.ledger_account
                               ORDER BY (l.start_date <= pr.to_date) DESC, l.start_date DESC) AS rn
     FROM ledger_chart l) WHERE rn = 1) y),
per_acct AS (
  SELECT a.from_date, a.to_date, a.account_rk, substr(a.account_number, 1, 5) AS ledger_account,
         a.char_type AS characteristic, a.currency_code AS code,
         (SELECT sum(rub) FROM bal_rub b WHERE b.account_rk = a.account_rk AND b.on_date = a.from_date - 1) AS balance_in,
         (SELECT sum(deb) FROM turn_rub t WHERE t.account_rk = a.account_rk AND t.on_date BETWEEN a.from_date AND a.to_date) AS turn_deb,
         (SELECT sum(cre) FROM turn_rub t WHERE t.account_rk = a.account_rk AND t.on_date BETWEEN a.from_date AND a.to_date) AS turn_cre,
         (SELECT sum(rub) FROM bal_rub b WHERE b.account_rk = a.account_rk AND b.on_date = a.to_date) AS balance_out
  FROM acct a),
grouped AS (
  SELECT p.from_date, p.to_date, l.chapter, p.ledger_account, p.characteristic, {", ".join(sums)}
  FROM per_acct p LEFT JOIN led l ON l.to_date = p.to_date AND l.ledger_key = p.ledger_account
  GROUP BY 1, 2, 3, 4, 5)
SELECT from_date, to_date, chapter, ledger_account, characteristic, {", ".join(cols)} FROM grouped
""")


FORM_101_SQL = _form_101_sql(["DATE '2018-02-01'"], "DATE '2018-01-31'")
FORM_101_QUARTER_SQL = _form_101_sql(["DATE '2018-02-01'", "DATE '2018-03-01'", "DATE '2018-04-01'"],
                                     "DATE '2018-03-31'")
FORM_101_ODD_DATE_SQL = _form_101_sql(["DATE '2018-03-31'"], "DATE '2018-03-30'")
FORM_101_ROUBLE_IDENTITY_SQL = "WITH f AS (" + FORM_101_SQL + """)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       CAST(balance_in_rub + s * (turn_deb_rub - turn_cre_rub) AS DECIMAL(23,8)) AS expected_rub,
       CAST(balance_out_rub - (balance_in_rub + s * (turn_deb_rub - turn_cre_rub)) AS DECIMAL(23,8)) AS diff_rub
FROM (SELECT *, CASE characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS s FROM f)
"""


POSTING_SIDE_TOTALS_SQL = """
WITH cr AS (SELECT oper_date, credit_account_rk AS account_rk, sum(credit_amount) AS a, count(*) AS n
            FROM gl_postings GROUP BY 1, 2),
     db AS (SELECT oper_date, debet_account_rk AS account_rk, sum(debet_amount) AS a, count(*) AS n
            FROM gl_postings GROUP BY 1, 2)
SELECT coalesce(cr.oper_date, db.oper_date) AS oper_date, coalesce(cr.account_rk, db.account_rk) AS account_rk,
       CAST(coalesce(cr.a, 0) AS DECIMAL(23,8)) AS credit_amount, CAST(coalesce(db.a, 0) AS DECIMAL(23,8)) AS debet_amount,
       coalesce(cr.n, 0) AS credit_postings, coalesce(db.n, 0) AS debet_postings
FROM cr FULL OUTER JOIN db ON cr.oper_date = db.oper_date AND cr.account_rk = db.account_rk
"""

UNMATCHED_POSTING_ACCOUNTS_SQL = """
WITH named AS (SELECT credit_account_rk AS a FROM gl_postings
               UNION ALL
               SELECT debet_account_rk FROM gl_postings WHERE debet_account_rk IS DISTINCT FROM credit_account_rk),
     c AS (SELECT a AS account_rk, count(*) AS postings FROM named GROUP BY 1),
     x AS (SELECT c.*, EXISTS (SELECT 1 FROM acct_balance b WHERE b.account_rk = c.account_rk) AS in_snapshots,
                  EXISTS (SELECT 1 FROM acct_versions v WHERE v.account_rk = c.account_rk) AS in_versions FROM c)
SELECT * FROM x WHERE NOT in_snapshots OR NOT in_versions
"""

POSTINGS_FOR_ACCOUNTS_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, src_file, loaded_at
FROM gl_postings WHERE credit_account_rk IN (7002, 7003) OR debet_account_rk IN (7002, 7003)
"""

_SETTLEMENT_PREFIX = """(SELECT substr(account_number, 1, 5) FROM acct_versions WHERE account_rk = 7001
 ORDER BY data_actual_date DESC LIMIT 1)"""

ACCOUNTS_BY_PREFIX_SQL = f"""
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
FROM acct_versions WHERE starts_with(account_number, {_SETTLEMENT_PREFIX})
"""

INTERLEDGER_FLOWS_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS rid FROM gl_postings),
c AS (SELECT p.rid, arg_max(substr(v.account_number, 1, 5), v.data_actual_date) AS pre
      FROM p JOIN acct_versions v ON v.account_rk = p.credit_account_rk
       AND v.data_actual_date <= p.oper_date AND p.oper_date <= v.data_actual_end_date GROUP BY p.rid),
d AS (SELECT p.rid, arg_max(substr(v.account_number, 1, 5), v.data_actual_date) AS pre
      FROM p JOIN acct_versions v ON v.account_rk = p.debet_account_rk
       AND v.data_actual_date <= p.oper_date AND p.oper_date <= v.data_actual_end_date GROUP BY p.rid)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month, c.pre AS credit_prefix, d.pre AS debet_prefix,
       count(*) AS postings, CAST(coalesce(sum(p.credit_amount), 0) AS DECIMAL(23,8)) AS credit_amount,
       CAST(coalesce(sum(p.debet_amount), 0) AS DECIMAL(23,8)) AS debet_amount
FROM p LEFT JOIN c USING (rid) LEFT JOIN d USING (rid) GROUP BY 1, 2, 3
"""

TOP_ACCOUNTS_BY_TURNOVER_SQL = "WITH t AS (" + TURNOVER_RANGE_SQL + """),
m AS (SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk,
             CAST(sum(debet_amount_rub + credit_amount_rub) AS DECIMAL(23,8)) AS turnover_rub FROM t GROUP BY 1, 2)
SELECT month, CAST(rk AS INTEGER) AS rank, account_rk, turnover_rub FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY turnover_rub DESC, account_rk) AS rk FROM m)
WHERE rk <= 10
"""

LATE_POSTING_DAYS_SQL = """
SELECT oper_date, count(*) FILTER (WHERE late) AS late_postings,
       count(DISTINCT src_file) FILTER (WHERE late) AS late_files, max(loaded_at) AS last_loaded_at,
       CAST(max(CASE WHEN late THEN CAST(loaded_at AS DATE) - oper_date END) AS INTEGER) AS max_delay_days
FROM (SELECT *, loaded_at >= CAST(oper_date + 1 AS TIMESTAMPTZ) AS late FROM gl_postings)
GROUP BY 1 HAVING count(*) FILTER (WHERE late) > 0
"""

DUPLICATE_POSTINGS_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, src_file, loaded_at,
       count(*) AS copies
FROM gl_postings GROUP BY ALL HAVING count(*) > 1
"""

POSTING_FILES_SUMMARY_SQL = """
SELECT src_file, count(*) AS row_count, min(oper_date) AS first_oper_date, max(oper_date) AS last_oper_date,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE loaded_at >= CAST(oper_date + 1 AS TIMESTAMPTZ)) AS late_rows,
       count(*) FILTER (WHERE credit_amount IS NULL OR debet_amount IS NULL) AS null_amount_rows
FROM gl_postings GROUP BY 1
"""

HEAVY_HITTER_ACCOUNTS_SQL = """
WITH named AS (SELECT credit_account_rk AS a FROM gl_postings
               UNION ALL
               SELECT debet_account_rk FROM gl_postings WHERE debet_account_rk IS DISTINCT FROM credit_account_rk),
     n AS (SELECT count(*) AS n FROM gl_postings)
SELECT a AS account_rk, count(*) AS postings, count(*) / max(n.n) AS share
FROM named, n GROUP BY 1 HAVING count(*) >= 0.01 * max(n.n)
"""

VALID_ACCOUNTS_ON_SQL = """
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
FROM (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn FROM acct_versions
      WHERE data_actual_date <= DATE '2018-01-20' AND DATE '2018-01-20' <= data_actual_end_date) WHERE rn = 1
"""

ACCOUNT_VERSION_ISSUES_SQL = """
WITH o AS (SELECT *, lag(data_actual_end_date) OVER w AS pe, lag(char_type) OVER w AS pt FROM acct_versions
           WINDOW w AS (PARTITION BY account_rk ORDER BY data_actual_date, data_actual_end_date, char_type)),
g AS (SELECT account_rk, count(*) AS versions, count(*) FILTER (WHERE data_actual_date <= pe) AS "overlaps",
             count(*) FILTER (WHERE data_actual_date > pe + 1) AS gaps,
             count(*) FILTER (WHERE pt IS NOT NULL AND char_type <> pt) AS type_changes,
             bool_or(char_type IS NULL OR char_type NOT IN ('А', 'П')) AS unknown_type
      FROM o GROUP BY 1)
SELECT * FROM g WHERE "overlaps" > 0 OR gaps > 0 OR type_changes > 0 OR unknown_type
"""

RATE_RANGE_ISSUES_SQL = """
WITH r AS (SELECT DISTINCT currency_rk, data_actual_date AS s, data_actual_end_date AS e FROM fx_rates),
o AS (SELECT *, lag(e) OVER w AS pe, lag(s) OVER w AS ps FROM r
      WINDOW w AS (PARTITION BY currency_rk ORDER BY s, e NULLS FIRST))
SELECT currency_rk, 'gap' AS issue, pe AS from_date, s - 1 AS to_date FROM o
WHERE ps IS NOT NULL AND pe IS NOT NULL AND s > pe
UNION ALL
SELECT currency_rk, 'overlap', s,
       CASE WHEN pe IS NULL AND e IS NULL THEN NULL
            WHEN pe IS NULL THEN e - 1 WHEN e IS NULL THEN pe - 1 ELSE least(pe, e) - 1 END
FROM o WHERE ps IS NOT NULL AND (pe IS NULL OR s < pe)
UNION ALL
SELECT DISTINCT currency_rk, 'none', CAST(NULL AS DATE), CAST(NULL AS DATE) FROM acct_versions
WHERE currency_rk NOT IN (SELECT currency_rk FROM fx_rates WHERE currency_rk IS NOT NULL)
"""

_LATEST_VERSION = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_rk
   ORDER BY data_actual_date DESC) AS rn FROM acct_versions) WHERE rn = 1)"""

SNAPSHOT_CURRENCY_CONFLICTS_SQL = f"""
SELECT b.on_date, b.account_rk, b.currency_rk AS snapshot_currency_rk, l.currency_rk AS account_currency_rk
FROM acct_balance b JOIN {_LATEST_VERSION} l USING (account_rk)
WHERE b.currency_rk IS NULL OR b.currency_rk <> l.currency_rk
"""

ATTACH_LEDGER_SQL = """
WITH a AS (SELECT account_rk, substr(account_number, 1, 5) AS la FROM (
             SELECT *, row_number() OVER (PARTITION BY account_rk
               ORDER BY (data_actual_date <= DATE '2018-01-31') DESC, data_actual_date DESC) AS rn
             FROM acct_versions) WHERE rn = 1),
l AS (SELECT CAST(ledger_account AS VARCHAR) AS k, chapter, ledger_account_name FROM (
        SELECT *, row_number() OVER (PARTITION BY ledger_account
          ORDER BY (start_date <= DATE '2018-01-31') DESC, start_date DESC) AS rn FROM ledger_chart) WHERE rn = 1)
SELECT a.account_rk, a.la AS ledger_account, l.chapter, l.ledger_account_name, l.k IS NOT NULL AS matched
FROM a LEFT JOIN l ON l.k = a.la
"""

TURNOVER_CONTROL_TOTALS_SQL = "WITH t AS (" + TURNOVER_RANGE_SQL + f"""),
lp AS (SELECT account_rk, substr(account_number, 1, 5) AS prefix FROM {_LATEST_VERSION})
SELECT lp.prefix, CAST(sum(t.debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       CAST(sum(t.credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub,
       count(DISTINCT t.account_rk) AS accounts
FROM t LEFT JOIN lp USING (account_rk) GROUP BY 1
"""

SNAPSHOT_BALANCE_BREAKS_SQL = "WITH m AS (" + BALANCE_RANGE_SQL + """)
SELECT s.on_date, s.account_rk, CAST(s.balance_out AS DECIMAL(23,8)) AS snapshot_balance,
       m.balance_out AS mart_balance, CAST(s.balance_out - m.balance_out AS DECIMAL(23,8)) AS difference,
       (s.balance_out - m.balance_out) = 0 AS matches
FROM acct_balance s LEFT JOIN m USING (on_date, account_rk)
WHERE s.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
"""

CURRENCY_SPLIT_BALANCES_SQL = "WITH m AS (" + BALANCE_RANGE_SQL + """),
v AS (SELECT m.on_date, m.account_rk, m.balance_out_rub,
             arg_max(substr(a.account_number, 1, 5), a.data_actual_date) AS pre,
             arg_max(a.currency_code, a.data_actual_date) AS code
      FROM m LEFT JOIN acct_versions a ON a.account_rk = m.account_rk AND a.data_actual_date <= m.on_date
      GROUP BY 1, 2, 3),
g AS (SELECT on_date, pre AS prefix,
             CAST(coalesce(sum(CASE WHEN code IN ('810', '643') THEN balance_out_rub END), 0) AS DECIMAL(23,8)) AS balance_rub,
             CAST(coalesce(sum(CASE WHEN code IS NOT NULL AND code NOT IN ('810', '643') THEN balance_out_rub END), 0) AS DECIMAL(23,8)) AS balance_val,
             CAST(coalesce(sum(balance_out_rub), 0) AS DECIMAL(23,8)) AS balance_total
      FROM v GROUP BY 1, 2)
SELECT *, CAST(round(balance_total * 0.001, 8) AS DECIMAL(23,8)) AS r_balance_total FROM g
"""

_JAN_BALANCE = "WITH " + _balance_body(SPAN_LO, "DATE '2018-01-31'") + f"""
SELECT b.on_date, b.account_rk, b.balance_out, {_rub('b.balance_out', 'r.reduced_cource')} AS balance_out_rub
FROM bal b LEFT JOIN rate_day r ON r.currency_rk = b.currency_rk AND r.on_date = b.on_date
"""

LEDGER_PREFIX_CHECK_SQL = f"""
WITH acct AS (
  SELECT DISTINCT account_rk, CASE WHEN currency_code IN ('810', '643') THEN 'rub' ELSE 'val' END AS split
  FROM acct_versions WHERE starts_with(account_number, {_SETTLEMENT_PREFIX})
  UNION
  SELECT DISTINCT account_rk, 'all' FROM acct_versions WHERE starts_with(account_number, {_SETTLEMENT_PREFIX})),
seed AS ({SEED_SQL}),
t AS ({TURNOVER_RANGE_SQL}),
b AS ({_JAN_BALANCE}),
splits AS (SELECT * FROM (VALUES ('rub'), ('val'), ('all')) v(split))
SELECT s.split,
  (SELECT CAST(sum(x.balance_out) AS DECIMAL(23,8)) FROM seed x JOIN acct a USING (account_rk) WHERE a.split = s.split) AS opening_balance,
  (SELECT CAST(sum(x.balance_out_rub) AS DECIMAL(23,8)) FROM seed x JOIN acct a USING (account_rk) WHERE a.split = s.split) AS opening_balance_rub,
  (SELECT CAST(sum(x.debet_amount_rub) AS DECIMAL(23,8)) FROM t x JOIN acct a USING (account_rk)
    WHERE a.split = s.split AND x.on_date <= DATE '2018-01-31') AS debet_rub,
  (SELECT CAST(sum(x.credit_amount_rub) AS DECIMAL(23,8)) FROM t x JOIN acct a USING (account_rk)
    WHERE a.split = s.split AND x.on_date <= DATE '2018-01-31') AS credit_rub,
  (SELECT CAST(sum(x.balance_out) AS DECIMAL(23,8)) FROM b x JOIN acct a USING (account_rk)
    WHERE a.split = s.split AND x.on_date = DATE '2018-01-31') AS closing_balance,
  (SELECT CAST(sum(x.balance_out_rub) AS DECIMAL(23,8)) FROM b x JOIN acct a USING (account_rk)
    WHERE a.split = s.split AND x.on_date = DATE '2018-01-31') AS closing_balance_rub
FROM splits s
"""

LOAN_HOLIDAY_INFO_SQL = """
SELECT d.deal_rk, h.effective_from_date, h.effective_to_date, d.agreement_rk, d.account_rk, d.client_rk,
       d.department_rk, d.product_rk, p.product_name, d.deal_type_cd, d.deal_start_date, d.deal_name,
       d.deal_num AS deal_number, CAST(d.deal_sum AS DECIMAL(23,8)) AS deal_sum, h.loan_holiday_type_cd,
       h.loan_holiday_start_date, h.loan_holiday_finish_date, h.loan_holiday_fact_finish_date,
       h.loan_holiday_finish_flg, h.loan_holiday_last_possible_date
FROM loan_deals d
LEFT JOIN loan_holidays h ON h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
LEFT JOIN loan_products p ON p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date
"""

DEAL_VERSIONS_ON_SQL = """
SELECT DISTINCT * FROM loan_deals
WHERE effective_from_date <= DATE '2023-06-30' AND DATE '2023-06-30' <= effective_to_date
"""

LOAN_VERSION_MISMATCHES_SQL = """
WITH v AS (SELECT DISTINCT deal_rk, effective_from_date, product_rk FROM loan_deals),
x AS (SELECT v.*,
        (SELECT count(*) FROM loan_holidays h WHERE h.deal_rk = v.deal_rk
           AND h.effective_from_date = v.effective_from_date) AS holidays_same,
        (SELECT count(*) FROM loan_holidays h WHERE h.deal_rk = v.deal_rk
           AND (h.effective_from_date IS NULL OR v.effective_from_date IS NULL
                OR h.effective_from_date <> v.effective_from_date)) AS holidays_other,
        EXISTS (SELECT 1 FROM loan_products p WHERE p.product_rk = v.product_rk
                  AND p.effective_from_date = v.effective_from_date) AS product_same,
        EXISTS (SELECT 1 FROM loan_products p WHERE p.product_rk = v.product_rk) AS product_known
      FROM v)
SELECT * FROM x WHERE (holidays_other > 0 AND holidays_same = 0) OR (product_known AND NOT product_same)
"""

HOLIDAY_SUMMARY_BY_PRODUCT_SQL = "WITH m AS (" + LOAN_HOLIDAY_INFO_SQL + """),
h AS (SELECT product_rk, loan_holiday_type_cd, deal_rk, loan_holiday_start_date,
             coalesce(bool_or(loan_holiday_finish_flg), false) AS fin
      FROM m WHERE loan_holiday_start_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT product_rk, loan_holiday_type_cd, count(DISTINCT deal_rk) AS deals, count(*) AS holidays,
       count(*) FILTER (WHERE fin) AS finished
FROM h GROUP BY 1, 2
"""

EVENT_DURATIONS_SQL = """
SELECT event_id, log_id, table_name, status, message, start_time, end_time,
       CASE WHEN end_time IS NOT NULL AND start_time IS NOT NULL THEN end_time - start_time END AS duration
FROM load_log
"""

RUN_HISTORY_SQL = """
WITH e AS (SELECT *, coalesce(end_time, start_time) AS t FROM load_log),
l AS (SELECT log_id, status, message FROM (
        SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY t DESC NULLS LAST, event_id DESC) AS rn FROM e)
      WHERE rn = 1),
g AS (SELECT log_id, min(table_name) AS table_name, min(start_time) AS start_time, max(end_time) AS end_time
      FROM load_log GROUP BY 1)
SELECT g.log_id, g.table_name, g.start_time, g.end_time, l.status, l.message,
       g.end_time - g.start_time AS duration
FROM g JOIN l USING (log_id)
"""

RUN_SUMMARY_BY_TABLE_SQL = "WITH h AS (" + RUN_HISTORY_SQL + """)
SELECT table_name, count(*) AS runs,
       count(*) FILTER (WHERE status IN ('Success', 'COMPLETED')) AS succeeded,
       count(*) FILTER (WHERE status IN ('Failed', 'FAILED')) AS failed,
       count(*) FILTER (WHERE status = 'No Data') AS no_data,
       count(*) FILTER (WHERE status IN ('In Progress', 'STARTED')) AS unfinished,
       to_microseconds(CAST(sum(epoch_us(end_time) - epoch_us(start_time)) AS BIGINT)) AS total_duration
FROM h GROUP BY 1
"""


MONTH_END_CLOSE_SQL = _form_101_sql(["DATE '2018-04-01'"], "DATE '2018-03-31'")

_FIELDS_AS_TEXT = ", ".join(
    ["coalesce(strftime(from_date, '%Y-%m-%d'), '')", "coalesce(strftime(to_date, '%Y-%m-%d'), '')",
     "coalesce(chapter, '')", "coalesce(ledger_account, '')", "coalesce(characteristic, '')"]
    + [f"coalesce(CAST({m} AS VARCHAR), '')" for m in
       [x for fam in _MEASURES for x in (fam, "r_" + fam)]])

EXPORT_FORM_101_CSV_SQL = "WITH f AS (" + FORM_101_SQL + """)
SELECT 'from_date;to_date;chapter;ledger_account;characteristic;""" + ";".join(
    x for fam in _MEASURES for x in (fam, "r_" + fam)) + """' AS line
UNION ALL
SELECT concat_ws(';', """ + _FIELDS_AS_TEXT + """) FROM f
"""

_LATE_DAYS = """(SELECT DISTINCT oper_date FROM gl_postings
  WHERE loaded_at >= TIMESTAMPTZ '2018-02-05 00:00:00+00'
    AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31')"""

RESTATE_LATE_TURNOVER_SQL = "SELECT * FROM (" + TURNOVER_RANGE_SQL + ") WHERE on_date IN " + _LATE_DAYS

RESTATE_LATE_BALANCES_SQL = ("SELECT * FROM (" + BALANCE_RANGE_SQL + ") WHERE on_date >= (SELECT min(oper_date) FROM "
                             + _LATE_DAYS + ")")


DAILY_BALANCE_TOTALS_SQL = "WITH m AS (" + BALANCE_RANGE_SQL + """),
t AS (SELECT d AS on_date, account_rk, char_type FROM (
  SELECT days.d, v.account_rk, v.char_type,
         row_number() OVER (PARTITION BY v.account_rk, days.d ORDER BY v.data_actual_date DESC) AS rn
  FROM (SELECT CAST(d AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) r(d)) days
  JOIN acct_versions v ON v.data_actual_date <= days.d AND days.d <= v.data_actual_end_date) WHERE rn = 1)
SELECT m.on_date, t.char_type, count(*) AS accounts, CAST(sum(m.balance_out) AS DECIMAL(23,8)) AS balance_out,
       CAST(sum(m.balance_out_rub) AS DECIMAL(23,8)) AS balance_out_rub
FROM m LEFT JOIN t USING (on_date, account_rk) GROUP BY 1, 2
"""

TURNOVER_BY_CURRENCY_DAILY_SQL = "WITH t AS (" + TURNOVER_RANGE_SQL + """),
c AS (SELECT account_rk, currency_rk FROM (SELECT account_rk, currency_rk,
        row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) AS rn FROM acct_balance) WHERE rn = 1)
SELECT t.on_date, c.currency_rk, CAST(sum(t.debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       CAST(sum(t.credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub, count(*) AS accounts
FROM t LEFT JOIN c USING (account_rk) GROUP BY 1, 2
"""


DORMANT_ACCOUNTS_SQL = "WITH b AS (" + _JAN_BALANCE + """),
acct AS (SELECT DISTINCT account_rk FROM acct_versions
         WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'),
active AS (SELECT credit_account_rk AS account_rk FROM gl_postings
           WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
           UNION SELECT debet_account_rk FROM gl_postings
           WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'),
pre AS (SELECT account_rk, substr(account_number, 1, 5) AS prefix FROM (
          SELECT *, row_number() OVER (PARTITION BY account_rk
            ORDER BY (data_actual_date <= DATE '2018-01-31') DESC, data_actual_date DESC) AS rn
          FROM acct_versions) WHERE rn = 1)
SELECT a.account_rk, pre.prefix, b.balance_out AS closing_balance, b.balance_out_rub AS closing_balance_rub
FROM acct a LEFT JOIN pre USING (account_rk)
LEFT JOIN b ON b.account_rk = a.account_rk AND b.on_date = DATE '2018-01-31'
WHERE a.account_rk NOT IN (SELECT account_rk FROM active WHERE account_rk IS NOT NULL)
"""


# Balance mart rows with rate, version and signed turnover of the day, and the rows
# of the day before (the first day: the seed).
_DAILY = "WITH " + _balance_body(SPAN_LO, SPAN_HI) + f""",
rolled AS (SELECT b.on_date, b.account_rk, b.balance_out, {_rub('b.balance_out', 'r.reduced_cource')} AS balance_out_rub,
                  b.currency_rk, av.char_type, CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS rate,
                  CASE av.char_type WHEN 'А' THEN coalesce(k.debet_amount, 0) - coalesce(k.credit_amount, 0)
                                    WHEN 'П' THEN coalesce(k.credit_amount, 0) - coalesce(k.debet_amount, 0) ELSE 0 END AS moved
           FROM bal b JOIN av USING (on_date, account_rk) LEFT JOIN known k USING (on_date, account_rk)
                LEFT JOIN rate_day r ON r.currency_rk = b.currency_rk AND r.on_date = b.on_date),
opened AS ({SEED_SQL}),
every AS (SELECT on_date, account_rk, balance_out, balance_out_rub FROM rolled
          UNION ALL SELECT on_date, account_rk, balance_out, balance_out_rub FROM opened),
daily AS (SELECT r.*, p.account_rk IS NOT NULL AS follows,
                 CAST(round(coalesce(p.balance_out, 0) * r.rate - coalesce(p.balance_out_rub, 0), 8) AS DECIMAL(23,8)) AS effect
          FROM rolled r LEFT JOIN every p ON p.account_rk = r.account_rk AND p.on_date = r.on_date - 1)
"""

REVALUATION_BY_CURRENCY_SQL = _DAILY + """
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, currency_rk,
       CAST(coalesce(sum(effect) FILTER (WHERE char_type = 'А'), 0) AS DECIMAL(23,8)) AS asset_effect_rub,
       CAST(coalesce(sum(effect) FILTER (WHERE char_type = 'П'), 0) AS DECIMAL(23,8)) AS liability_effect_rub,
       CAST(sum(CASE char_type WHEN 'А' THEN effect ELSE -effect END) AS DECIMAL(23,8)) AS net_effect_rub
FROM daily WHERE follows AND char_type IN ('А', 'П') GROUP BY 1, 2
"""

ACCOUNT_STATEMENTS_SQL = _DAILY + """,
turn AS (""" + TURNOVER_RANGE_SQL + """),
months AS (SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk, count(*) AS days,
                  CAST(sum(balance_out_rub) * 100000000 AS HUGEINT) AS units FROM rolled GROUP BY 1, 2)
SELECT m.month, m.account_rk, coalesce(o.balance_out, 0) AS opening_balance, coalesce(o.balance_out_rub, 0) AS opening_balance_rub,
       coalesce(t.d, 0) AS debet_amount, coalesce(t.dr, 0) AS debet_amount_rub, coalesce(t.c, 0) AS credit_amount,
       coalesce(t.cr, 0) AS credit_amount_rub, coalesce(e.balance_out, 0) AS closing_balance,
       coalesce(e.balance_out_rub, 0) AS closing_balance_rub, days,
       CAST(sign(units) * ((2 * abs(units) + days) // (2 * days)) AS DECIMAL(38,0)) * 0.00000001 AS average_balance_rub
FROM months m LEFT JOIN every o ON o.account_rk = m.account_rk AND o.on_date = m.month - 1
LEFT JOIN every e ON e.account_rk = m.account_rk AND e.on_date = last_day(m.month)
LEFT JOIN (SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk, sum(debet_amount) AS d, sum(debet_amount_rub) AS dr,
                  sum(credit_amount) AS c, sum(credit_amount_rub) AS cr FROM turn GROUP BY 1, 2) t
  ON t.account_rk = m.account_rk AND t.month = m.month
"""

ACCOUNT_LIST_CONTROL_SQL = _DAILY + """,
turn AS (""" + TURNOVER_RANGE_SQL + """)
SELECT CAST(d AS DATE) AS on_date,
       (SELECT CAST(sum(balance_out) AS DECIMAL(23,8)) FROM every e WHERE e.on_date = d AND account_rk IN (7001, 7002, 7003)) AS balance_out,
       (SELECT CAST(sum(balance_out_rub) AS DECIMAL(23,8)) FROM every e WHERE e.on_date = d AND account_rk IN (7001, 7002, 7003)) AS balance_out_rub,
       (SELECT CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) FROM turn t WHERE t.on_date = d AND account_rk IN (7001, 7002, 7003)) AS debet_amount_rub,
       (SELECT CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) FROM turn t WHERE t.on_date = d AND account_rk IN (7001, 7002, 7003)) AS credit_amount_rub
FROM range(DATE '2017-12-31', DATE '2018-02-01', INTERVAL 1 DAY) x(d)
"""

ACCOUNT_LEDGER_CARDS_SQL = _DAILY + """,
entry AS (SELECT oper_date AS on_date, debet_account_rk AS account_rk, 'debet' AS side, credit_account_rk AS counter_account_rk,
                 debet_amount AS amount, loaded_at, src_file FROM p
          UNION ALL SELECT oper_date, credit_account_rk, 'credit', debet_account_rk, credit_amount, loaded_at, src_file FROM p),
placed AS (SELECT e.*, r.char_type, r.balance_out - r.moved AS before,
                  CASE WHEN (e.side = 'debet') = (r.char_type = 'А') THEN coalesce(e.amount, 0) ELSE -coalesce(e.amount, 0) END AS adds
           FROM entry e JOIN rolled r USING (on_date, account_rk) WHERE account_rk IN (SELECT account_rk FROM acct_balance))
SELECT on_date, account_rk, row_number() OVER w AS entry_no, side, counter_account_rk, amount, loaded_at, src_file,
       CAST(CASE WHEN char_type IN ('А', 'П') THEN before + sum(adds) OVER (w ROWS UNBOUNDED PRECEDING) ELSE 0 END AS DECIMAL(23,8)) AS balance_after
FROM placed WINDOW w AS (PARTITION BY account_rk, on_date ORDER BY loaded_at, src_file, side, counter_account_rk, amount NULLS FIRST)
"""

FORM_101_BRIDGE_SQL = _DAILY + """,
report AS (""" + FORM_101_SQL + """),
line AS (SELECT a.account_rk, substr(a.account_number, 1, 5) AS ledger_account, a.char_type AS characteristic FROM (
           SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY (data_actual_date <= DATE '2018-01-31') DESC, data_actual_date DESC) AS rn
           FROM acct_versions) a WHERE rn = 1),
sums AS (SELECT ledger_account, characteristic, sum(CAST(round(moved * rate, 8) AS DECIMAL(23,8))) AS posted, sum(effect) AS revalued
         FROM daily JOIN line USING (account_rk) WHERE on_date <= DATE '2018-01-31' GROUP BY 1, 2)
SELECT from_date, to_date, chapter, r.ledger_account, r.characteristic, balance_in_total AS opening_rub,
       coalesce(posted, 0) AS posted_rub, coalesce(revalued, 0) AS revalued_rub,
       balance_out_total - balance_in_total - coalesce(posted, 0) - coalesce(revalued, 0) AS other_rub, balance_out_total AS closing_rub
FROM report r LEFT JOIN sums s ON s.ledger_account IS NOT DISTINCT FROM r.ledger_account
  AND s.characteristic IS NOT DISTINCT FROM r.characteristic
"""

WRONG_SIDE_BALANCES_SQL = "WITH m AS (" + BALANCE_RANGE_SQL + """),
neg AS (SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INT) AS g FROM m WHERE balance_out < 0),
runs AS (SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*) AS days, min(balance_out) AS lowest_balance
         FROM neg GROUP BY account_rk, g),
named AS (SELECT *, (SELECT substr(account_number, 1, 5) FROM acct_versions v WHERE v.account_rk = r.account_rk
                      AND r.to_date BETWEEN data_actual_date AND data_actual_end_date ORDER BY data_actual_date DESC LIMIT 1) AS ledger_account
          FROM runs r)
SELECT *, (SELECT pair_account FROM ledger_chart l WHERE CAST(l.ledger_account AS VARCHAR) = n.ledger_account
           ORDER BY (start_date <= n.to_date) DESC, start_date DESC LIMIT 1) AS pair_account FROM named n
"""

FILED_AT = "TIMESTAMPTZ '2018-02-05 00:00:00+00'"

FORM_101_CORRECTIONS_SQL = ("WITH n AS (" + FORM_101_SQL + "), o AS (" + FORM_101_SQL.replace(
    "gl_postings", f"(SELECT * FROM gl_postings WHERE loaded_at < {FILED_AT})") + """)
SELECT n.from_date, n.to_date, n.chapter, n.ledger_account, n.characteristic,
       o.balance_in_total AS filed_balance_in_total, n.balance_in_total AS current_balance_in_total,
       o.turn_deb_total AS filed_turn_deb_total, n.turn_deb_total AS current_turn_deb_total,
       o.turn_cre_total AS filed_turn_cre_total, n.turn_cre_total AS current_turn_cre_total,
       o.balance_out_total AS filed_balance_out_total, n.balance_out_total AS current_balance_out_total
FROM n JOIN o ON n.chapter IS NOT DISTINCT FROM o.chapter AND n.ledger_account IS NOT DISTINCT FROM o.ledger_account
  AND n.characteristic IS NOT DISTINCT FROM o.characteristic
WHERE n.balance_in_total <> o.balance_in_total OR n.turn_deb_total <> o.turn_deb_total
   OR n.turn_cre_total <> o.turn_cre_total OR n.balance_out_total <> o.balance_out_total
""")

# Each account's days are cut where any version starts or ends; the latest version
# that covers a cut counts up to the next one.
CLOSE_ACCOUNT_VERSIONS_SQL = """
WITH v AS (SELECT * FROM acct_versions WHERE data_actual_date <= data_actual_end_date),
cuts AS (SELECT DISTINCT account_rk, unnest([data_actual_date, CAST(data_actual_end_date + 1 AS DATE)]) AS d FROM v),
parts AS (SELECT account_rk, d, lead(d) OVER (PARTITION BY account_rk ORDER BY d) AS until FROM cuts),
top AS (SELECT p.account_rk, p.d, p.until, arg_max(struct_pack(n := v.account_number, t := v.char_type, c := v.currency_rk,
               k := v.currency_code), v.data_actual_date) AS x
        FROM parts p JOIN v ON v.account_rk = p.account_rk AND p.d BETWEEN v.data_actual_date AND v.data_actual_end_date
        GROUP BY ALL),
marked AS (SELECT *, CASE WHEN lag(until) OVER w = d AND lag(x) OVER w = x THEN 0 ELSE 1 END AS new
           FROM top WINDOW w AS (PARTITION BY account_rk ORDER BY d)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY account_rk ORDER BY d) AS r FROM marked)
SELECT min(d) AS data_actual_date, CAST(max(until) - 1 AS DATE) AS data_actual_end_date, account_rk, any_value(x.n) AS account_number,
       any_value(x.t) AS char_type, any_value(x.c) AS currency_rk, any_value(x.k) AS currency_code
FROM runs GROUP BY account_rk, r
"""

LOAN_HOLIDAY_OVERLAPS_SQL = """
WITH h AS (SELECT DISTINCT deal_rk, loan_holiday_type_cd, loan_holiday_start_date, loan_holiday_finish_date FROM loan_holidays
           WHERE loan_holiday_start_date <= loan_holiday_finish_date),
vers AS (SELECT DISTINCT x.deal_rk, x.loan_holiday_type_cd, x.loan_holiday_start_date, x.loan_holiday_finish_date,
                x.effective_from_date AS e
         FROM loan_holidays x JOIN loan_deals d ON d.deal_rk = x.deal_rk AND d.effective_from_date = x.effective_from_date),
numbered AS (SELECT *, row_number() OVER () AS id FROM h),
pairs AS (SELECT a.*, EXISTS (SELECT 1 FROM vers x JOIN vers y ON x.deal_rk = y.deal_rk AND x.e = y.e
            WHERE x.deal_rk = a.deal_rk AND x.loan_holiday_type_cd IS NOT DISTINCT FROM a.loan_holiday_type_cd
              AND x.loan_holiday_start_date = a.loan_holiday_start_date AND x.loan_holiday_finish_date = a.loan_holiday_finish_date
              AND y.loan_holiday_type_cd IS NOT DISTINCT FROM b.loan_holiday_type_cd
              AND y.loan_holiday_start_date = b.loan_holiday_start_date AND y.loan_holiday_finish_date = b.loan_holiday_finish_date) AS m
          FROM numbered a JOIN numbered b ON a.deal_rk = b.deal_rk AND a.id <> b.id
            AND a.loan_holiday_start_date <= b.loan_holiday_finish_date AND b.loan_holiday_start_date <= a.loan_holiday_finish_date)
SELECT deal_rk, loan_holiday_type_cd, loan_holiday_start_date, loan_holiday_finish_date, count(*) AS overlaps, bool_or(m) AS multiplied
FROM pairs GROUP BY ALL
"""

HOLIDAY_EXPOSURE_MONTHLY_SQL = """
WITH t AS (SELECT CAST(d AS DATE) AS month, last_day(d) AS t FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) x(d)),
f AS (SELECT month, t, deal_rk, product_rk, deal_sum,
             row_number() OVER (PARTITION BY t, deal_rk ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, product_rk NULLS LAST) AS rn
      FROM t JOIN loan_deals ON effective_from_date <= t AND (effective_to_date >= t OR effective_to_date IS NULL)),
g AS (SELECT *, EXISTS (SELECT 1 FROM loan_holidays h WHERE h.deal_rk = f.deal_rk AND loan_holiday_start_date <= t
                          AND coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date) >= t) AS away FROM f WHERE rn = 1)
SELECT month, product_rk, count(*) AS deals, CAST(coalesce(sum(deal_sum), 0) AS DECIMAL(23,8)) AS deal_sum,
       count(*) FILTER (WHERE away) AS holiday_deals,
       CAST(coalesce(sum(deal_sum) FILTER (WHERE away), 0) AS DECIMAL(23,8)) AS holiday_sum
FROM g GROUP BY month, product_rk
"""


def oracle_queries() -> dict[str, str]:
    return {
        "loan_holiday_overlaps": LOAN_HOLIDAY_OVERLAPS_SQL,
        "holiday_exposure_monthly": HOLIDAY_EXPOSURE_MONTHLY_SQL,
        "turnover_as_of_rates": TURNOVER_AS_OF_SQL,
        "balance_range_fixed_rate": BALANCE_FIXED_RATE_SQL,
        "form_101_odd_date": FORM_101_ODD_DATE_SQL,
        "form_101_rouble_identity": FORM_101_ROUBLE_IDENTITY_SQL,
        "posting_side_totals": POSTING_SIDE_TOTALS_SQL,
        "unmatched_posting_accounts": UNMATCHED_POSTING_ACCOUNTS_SQL,
        "postings_for_accounts": POSTINGS_FOR_ACCOUNTS_SQL,
        "accounts_by_prefix": ACCOUNTS_BY_PREFIX_SQL,
        "interledger_flows": INTERLEDGER_FLOWS_SQL,
        "top_accounts_by_turnover": TOP_ACCOUNTS_BY_TURNOVER_SQL,
        "late_posting_days": LATE_POSTING_DAYS_SQL,
        "duplicate_postings": DUPLICATE_POSTINGS_SQL,
        "posting_files_summary": POSTING_FILES_SUMMARY_SQL,
        "heavy_hitter_accounts": HEAVY_HITTER_ACCOUNTS_SQL,
        "deal_versions_on": DEAL_VERSIONS_ON_SQL,
        "loan_version_mismatches": LOAN_VERSION_MISMATCHES_SQL,
        "holiday_summary_by_product": HOLIDAY_SUMMARY_BY_PRODUCT_SQL,
        "event_durations": EVENT_DURATIONS_SQL,
        "run_history": RUN_HISTORY_SQL,
        "run_summary_by_table": RUN_SUMMARY_BY_TABLE_SQL,
    }
