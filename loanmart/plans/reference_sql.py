"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`loanmart.plans.jobs` return.

The delivered tables are expected as views under their own names
(``lms_loan_daily``, ``lms_loan_updates``, ``label_definitions``,
``run_requests``, ``loan_payments``). The SQL re-derives every layer from the delivered text, so
a job that reads the stores back is compared with an independent statement
of the same rules. Approximate, sampled, fitted and streaming jobs have no
entry: their results are checked against exact versions and bounds instead.
"""

from __future__ import annotations


def _iso_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({col} AS DATE) END"
    )


def _whole(col: str) -> str:
    d = f"TRY_CAST({col} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) THEN TRY_CAST(trunc({d}) AS INTEGER) END"


def _fill_float(col: str) -> str:
    return f"CAST(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0 ELSE {col} END AS FLOAT)"


# The 24 month starts of the standard window as ISO text.
WINDOW_DATES_SQL = (
    "SELECT strftime(d, '%Y-%m-%d') AS d FROM "
    "range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-02', INTERVAL 1 MONTH) t(d)"
)


def silver_sql(source: str) -> str:
    """Silver rows of a relation holding the eleven text columns."""
    return f"""
    SELECT loan_id, Customer_ID, loan_start_date, coalesce(tenure, 0) AS tenure,
           coalesce(installment_num, 0) AS installment_num,
           {_fill_float('loan_amt')} AS loan_amt, {_fill_float('due_amt')} AS due_amt,
           {_fill_float('paid_amt')} AS paid_amt, {_fill_float('overdue_amt')} AS overdue_amt,
           {_fill_float('balance')} AS balance, snapshot_date,
           coalesce(mob, 0) AS mob, coalesce(installments_missed, 0) AS installments_missed,
           first_missed_date,
           CAST(CASE WHEN {_fill_float('overdue_amt')} > 0
                     THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS INTEGER) AS dpd
    FROM (
      SELECT *, CASE WHEN coalesce(installments_missed, 0) > 0 AND installments_missed <= 12000000
                     THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
      FROM (
        SELECT *, installment_num AS mob,
               TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0)) AS INTEGER)
                 AS installments_missed
        FROM (
          SELECT loan_id, Customer_ID, {_iso_date('loan_start_date')} AS loan_start_date,
                 {_whole('tenure')} AS tenure, {_whole('installment_num')} AS installment_num,
                 TRY_CAST(loan_amt AS FLOAT) AS loan_amt, TRY_CAST(due_amt AS FLOAT) AS due_amt,
                 TRY_CAST(paid_amt AS FLOAT) AS paid_amt, TRY_CAST(overdue_amt AS FLOAT) AS overdue_amt,
                 TRY_CAST(balance AS FLOAT) AS balance, {_iso_date('snapshot_date')} AS snapshot_date
          FROM {source}
        ) typed
      ) measured
    ) dated
    """


BRONZE_WINDOW_SQL = f"SELECT * FROM lms_loan_daily WHERE snapshot_date IN ({WINDOW_DATES_SQL})"

# Silver of the standard window straight from the extract.
SILVER_WINDOW_SQL = silver_sql(f"({BRONZE_WINDOW_SQL})")

_WITH_SILVER = f"WITH silver AS ({SILVER_WINDOW_SQL})\n"

# Standard gold (30 dpd at 6 months on book) of the window.
GOLD_WINDOW_SQL = (
    _WITH_SILVER
    + """SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
       '30dpd_6mob' AS label_def, snapshot_date FROM silver WHERE mob = 6"""
)

BRONZE_ONE_DATE_SQL = "SELECT * FROM lms_loan_daily WHERE snapshot_date = '2023-01-01'"

SILVER_ONE_DATE_SQL = silver_sql("(SELECT * FROM lms_loan_daily WHERE snapshot_date = '2023-01-01')")

GOLD_ONE_DATE_SQL = (
    "WITH silver AS ("
    + silver_sql("(SELECT * FROM lms_loan_daily WHERE snapshot_date = '2023-07-01')")
    + """)
SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
       '30dpd_6mob' AS label_def, snapshot_date FROM silver WHERE mob = 6"""
)

SINGLE_SNAPSHOT_SQL = "SELECT * FROM lms_loan_daily WHERE snapshot_date = '2023-03-31'"

VINTAGE_ANALYSIS_SQL = (
    _WITH_SILVER
    + """SELECT mob, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END)::DOUBLE AS bad_rate
FROM silver WHERE loan_start_date < DATE '2024-01-01' GROUP BY mob ORDER BY mob"""
)

LABEL_STORE_ROW_COUNT_SQL = f"SELECT count(*)::BIGINT AS row_count FROM ({GOLD_WINDOW_SQL})"

LABEL_STORE_PREVIEW_SQL = f"""SELECT * FROM ({GOLD_WINDOW_SQL})
ORDER BY snapshot_date NULLS FIRST, loan_id NULLS FIRST, Customer_ID NULLS FIRST, label NULLS FIRST
LIMIT 20"""

_CALENDAR = "(SELECT CAST(d AS DATE) AS snapshot_date FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-02', INTERVAL 1 MONTH) t(d))"

SNAPSHOT_ROW_COUNTS_SQL = (
    _WITH_SILVER
    + f""", cal AS {_CALENDAR}
SELECT cal.snapshot_date,
       (SELECT count(*) FROM silver s WHERE s.snapshot_date = cal.snapshot_date)::BIGINT AS bronze_rows,
       (SELECT count(*) FROM silver s WHERE s.snapshot_date = cal.snapshot_date)::BIGINT AS silver_rows,
       (SELECT count(*) FROM silver s WHERE s.snapshot_date = cal.snapshot_date AND s.mob = 6)::BIGINT AS gold_rows
FROM cal"""
)

BACKFILL_RESTART_SQL = (
    _WITH_SILVER
    + f""", cal AS {_CALENDAR},
counts AS (
  SELECT snapshot_date, count(*) AS n, count(*) FILTER (WHERE mob = 6) AS g FROM silver GROUP BY 1)
SELECT layer, cal.snapshot_date, CAST(coalesce(CASE layer WHEN 'gold' THEN g ELSE n END, 0) AS BIGINT) AS row_count
FROM cal CROSS JOIN (VALUES ('bronze'), ('silver'), ('gold')) l(layer)
LEFT JOIN counts USING (snapshot_date)"""
)

FINAL_INSTALLMENT_BADS_SQL = (
    _WITH_SILVER
    + """SELECT *, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag FROM silver
WHERE loan_start_date < DATE '2024-01-01' AND installment_num = 10"""
)

VINTAGE_CURVE_BY_ORIGINATION_MONTH_SQL = (
    _WITH_SILVER
    + """SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE dpd >= 30)::BIGINT AS bad_rows,
       (count(*) FILTER (WHERE dpd >= 30))::DOUBLE / count(*) AS bad_rate
FROM silver WHERE loan_start_date IS NOT NULL GROUP BY 1, 2"""
)

BAD_RATE_CURVES_BY_THRESHOLD_SQL = (
    _WITH_SILVER
    + """SELECT t.dpd AS dpd_threshold, mob,
       avg(CASE WHEN s.dpd >= t.dpd THEN 1 ELSE 0 END)::DOUBLE AS bad_rate
FROM silver s, (SELECT DISTINCT dpd FROM label_definitions) t
WHERE s.loan_start_date < DATE '2024-01-01' GROUP BY 1, 2"""
)

LABEL_STORE_PER_DEFINITION_SQL = (
    _WITH_SILVER
    + """SELECT d.label_def_id, s.loan_id, s.Customer_ID, CASE WHEN s.dpd >= d.dpd THEN 1 ELSE 0 END AS label,
       d.dpd || 'dpd_' || d.mob || 'mob' AS label_def, s.snapshot_date
FROM silver s JOIN label_definitions d ON s.mob = d.mob"""
)

LABEL_RATE_BY_SNAPSHOT_SQL = f"""SELECT label_def, snapshot_date, count(*)::BIGINT AS labelled,
       count(*) FILTER (WHERE label = 1)::BIGINT AS bad,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS bad_rate
FROM ({LABEL_STORE_PER_DEFINITION_SQL}) GROUP BY 1, 2"""

_BUCKET = """CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
     WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END"""

DELINQUENCY_BUCKET_SUMMARY_SQL = (
    _WITH_SILVER
    + f"""SELECT snapshot_date, {_BUCKET} AS bucket, count(*)::BIGINT AS rows,
       sum(CAST(balance AS DOUBLE)) AS balance, sum(CAST(overdue_amt AS DOUBLE)) AS overdue
FROM silver GROUP BY 1, 2"""
)

_STATES = f"""states AS (
  SELECT loan_id, snapshot_date, dpd, {_BUCKET} AS bucket
  FROM (SELECT loan_id, snapshot_date, max(dpd) AS dpd FROM silver GROUP BY 1, 2))"""

_TRANSITIONS = f""", {_STATES},
moves AS (
  SELECT a.loan_id, a.snapshot_date, a.dpd, a.bucket, b.snapshot_date AS next_date,
         b.dpd AS next_dpd, b.bucket AS next_bucket
  FROM states a JOIN states b
    ON a.loan_id = b.loan_id AND b.snapshot_date = CAST(a.snapshot_date + INTERVAL 1 MONTH AS DATE))
"""

ROLL_RATE_MATRIX_SQL = (
    _WITH_SILVER
    + _TRANSITIONS
    + """SELECT bucket AS from_bucket, next_bucket AS to_bucket, count(*)::BIGINT AS loans,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY bucket) AS share
FROM moves GROUP BY 1, 2"""
)

CURE_RATE_BY_SNAPSHOT_SQL = (
    _WITH_SILVER
    + _TRANSITIONS
    + f""", cal AS (SELECT * FROM {_CALENDAR} WHERE snapshot_date > DATE '2023-01-01'),
agg AS (SELECT next_date AS snapshot_date, count(*) AS delinquent,
               count(*) FILTER (WHERE next_dpd = 0) AS cured
        FROM moves WHERE dpd >= 30 GROUP BY 1)
SELECT cal.snapshot_date, coalesce(delinquent, 0)::BIGINT AS delinquent, coalesce(cured, 0)::BIGINT AS cured,
       CASE WHEN delinquent > 0 THEN cured::DOUBLE / delinquent END AS cure_rate
FROM cal LEFT JOIN agg USING (snapshot_date)"""
)

EVER_BAD_CURVE_SQL = (
    _WITH_SILVER
    + """, cohort AS (SELECT * FROM silver WHERE loan_start_date < DATE '2024-01-01'),
first_bad AS (SELECT loan_id, min(mob) FILTER (WHERE dpd >= 30) AS first_bad_mob FROM cohort GROUP BY 1),
seen AS (SELECT DISTINCT loan_id, mob FROM cohort)
SELECT mob, count(*)::BIGINT AS loans, count(*) FILTER (WHERE first_bad_mob <= mob)::BIGINT AS ever_bad,
       (count(*) FILTER (WHERE first_bad_mob <= mob))::DOUBLE / count(*) AS ever_bad_rate
FROM seen JOIN first_bad USING (loan_id) GROUP BY mob"""
)

TIME_TO_FIRST_DEFAULT_SQL = (
    _WITH_SILVER
    + """, bad AS (SELECT * FROM silver WHERE dpd >= 30),
first AS (SELECT loan_id, min(snapshot_date) AS first_bad_date FROM bad GROUP BY 1)
SELECT loan_id, first_bad_date, min(mob) AS first_bad_mob, max(dpd) AS dpd_then
FROM bad JOIN first USING (loan_id) WHERE bad.snapshot_date = first.first_bad_date
GROUP BY loan_id, first_bad_date"""
)

PORTFOLIO_SUMMARY_BY_SNAPSHOT_SQL = (
    _WITH_SILVER
    + """SELECT snapshot_date, count(DISTINCT loan_id)::BIGINT AS loans, count(*)::BIGINT AS rows,
       sum(CAST(balance AS DOUBLE)) AS balance,
       coalesce(sum(CAST(overdue_amt AS DOUBLE)) FILTER (WHERE overdue_amt > 0), 0) AS arrears,
       count(DISTINCT loan_id) FILTER (WHERE dpd >= 30)::BIGINT AS loans_30_plus
FROM silver GROUP BY 1"""
)

ORIGINATION_VOLUME_BY_MONTH_SQL = (
    _WITH_SILVER
    + """SELECT start_month, count(DISTINCT loan_id)::BIGINT AS new_loans, sum(CAST(loan_amt AS DOUBLE)) AS principal
FROM (SELECT DISTINCT CAST(date_trunc('month', loan_start_date) AS DATE) AS start_month, loan_id, loan_amt
      FROM silver WHERE mob = 0) GROUP BY 1"""
)

CUSTOMER_EXPOSURE_LATEST_SQL = (
    _WITH_SILVER
    + """SELECT Customer_ID, count(DISTINCT loan_id)::BIGINT AS loans, sum(CAST(balance AS DOUBLE)) AS balance,
       coalesce(sum(CAST(overdue_amt AS DOUBLE)) FILTER (WHERE overdue_amt > 0), 0) AS arrears,
       max(dpd) AS worst_dpd
FROM silver WHERE snapshot_date = DATE '2024-12-01' GROUP BY 1"""
)

CUSTOMER_LABEL_SUMMARY_SQL = f"""SELECT Customer_ID, count(DISTINCT loan_id)::BIGINT AS labelled_loans,
       count(DISTINCT loan_id) FILTER (WHERE label = 1)::BIGINT AS bad_loans,
       (count(DISTINCT loan_id) FILTER (WHERE label = 1))::DOUBLE / count(DISTINCT loan_id) AS bad_share
FROM ({GOLD_WINDOW_SQL}) GROUP BY 1"""

PANEL_GAP_REPORT_SQL = (
    _WITH_SILVER
    + """, spans AS (
  SELECT loan_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
         CAST((year(max(snapshot_date)) * 12 + month(max(snapshot_date)))
              - (year(min(snapshot_date)) * 12 + month(min(snapshot_date))) + 1 AS INTEGER) AS expected,
         CAST(count(DISTINCT snapshot_date) AS INTEGER) AS present
  FROM silver GROUP BY 1)
SELECT loan_id, first_date, last_date, expected, present, CAST(expected - present AS INTEGER) AS missing
FROM spans WHERE expected - present > 0"""
)

DUPLICATE_SNAPSHOT_REPORT_SQL = """SELECT loan_id, snapshot_date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
             overdue_amt, balance, snapshot_date, count(*) AS n
      FROM lms_loan_daily GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) > 1"""

INSTALLMENT_SEQUENCE_ANOMALIES_SQL = (
    _WITH_SILVER
    + """SELECT loan_id, snapshot_date, mob, expected_mob FROM (
  SELECT *, CAST((year(snapshot_date) * 12 + month(snapshot_date))
                 - (year(loan_start_date) * 12 + month(loan_start_date)) AS INTEGER) AS expected_mob
  FROM silver WHERE loan_start_date IS NOT NULL AND snapshot_date IS NOT NULL)
WHERE mob <> expected_mob"""
)

TOP_CUSTOMERS_BY_ARREARS_SQL = (
    _WITH_SILVER
    + """SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, Customer_ID, arrears FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY arrears DESC, Customer_ID ASC) AS rank
  FROM (SELECT snapshot_date, Customer_ID,
               sum(CAST(overdue_amt AS DOUBLE)) FILTER (WHERE overdue_amt > 0) AS arrears
        FROM silver WHERE Customer_ID IS NOT NULL GROUP BY 1, 2)
  WHERE arrears > 0) WHERE rank <= 10"""
)

DISTINCT_CUSTOMERS_BY_SNAPSHOT_SQL = (
    _WITH_SILVER
    + """SELECT snapshot_date, count(DISTINCT Customer_ID)::BIGINT AS customers,
       count(DISTINCT loan_id)::BIGINT AS loans FROM silver GROUP BY 1"""
)

WRITE_OFF_CANDIDATES_SQL = (
    _WITH_SILVER
    + """, last AS (SELECT loan_id, max(snapshot_date) AS snapshot_date FROM silver GROUP BY 1)
SELECT loan_id, snapshot_date, max(dpd) AS dpd, max(balance) AS balance
FROM silver JOIN last USING (loan_id, snapshot_date) GROUP BY 1, 2
HAVING max(dpd) >= 90 AND max(balance) > 0"""
)

PAYMENT_COVERAGE_BY_SNAPSHOT_SQL = (
    _WITH_SILVER
    + """SELECT snapshot_date, sum(CAST(due_amt AS DOUBLE)) AS due, sum(CAST(paid_amt AS DOUBLE)) AS paid,
       CASE WHEN sum(CAST(due_amt AS DOUBLE)) <> 0
            THEN sum(CAST(paid_amt AS DOUBLE)) / sum(CAST(due_amt AS DOUBLE)) END AS coverage
FROM silver GROUP BY 1"""
)

CREDIT_BALANCE_REPORT_SQL = (
    _WITH_SILVER
    + """SELECT snapshot_date, count(*)::BIGINT AS rows, count(DISTINCT loan_id)::BIGINT AS loans,
       -sum(CAST(overdue_amt AS DOUBLE)) AS credit
FROM silver WHERE overdue_amt < 0 GROUP BY 1"""
)

BAD_RATE_BY_TENURE_AND_MOB_SQL = (
    _WITH_SILVER
    + """SELECT tenure, mob, count(*)::BIGINT AS rows, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END)::DOUBLE AS bad_rate
FROM silver WHERE loan_start_date < DATE '2024-01-01' GROUP BY 1, 2"""
)

LABEL_RATE_BY_AMOUNT_BAND_SQL = (
    _WITH_SILVER
    + """SELECT band, count(*)::BIGINT AS labelled, count(*) FILTER (WHERE dpd >= 30)::BIGINT AS bad,
       (count(*) FILTER (WHERE dpd >= 30))::DOUBLE / count(*) AS bad_rate
FROM (SELECT *, CASE WHEN loan_amt < 2500 THEN '<2500' WHEN loan_amt < 10000 THEN '2500-9999'
                     WHEN loan_amt < 50000 THEN '10000-49999' ELSE '>=50000' END AS band
      FROM silver WHERE mob = 6) GROUP BY 1"""
)

BORDERLINE_LABELS_SQL = (
    _WITH_SILVER
    + """SELECT loan_id, snapshot_date, dpd, overdue_amt,
       CASE WHEN dpd IS NULL THEN 'no_dpd' WHEN dpd IN (28, 29) THEN 'short_month' ELSE 'under_threshold' END AS reason
FROM silver WHERE mob = 6 AND overdue_amt > 0 AND NOT coalesce(dpd >= 30, false)"""
)

LABEL_DEFINITION_AGREEMENT_SQL = (
    _WITH_SILVER
    + """SELECT CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label_a, CASE WHEN dpd >= 90 THEN 1 ELSE 0 END AS label_b,
       count(*)::BIGINT AS rows FROM silver WHERE mob = 6 GROUP BY 1, 2"""
)

CONCURRENT_LOANS_PER_CUSTOMER_SQL = (
    _WITH_SILVER
    + """SELECT snapshot_date, Customer_ID, count(DISTINCT loan_id)::BIGINT AS loans,
       sum(CAST(balance AS DOUBLE)) AS balance
FROM silver WHERE Customer_ID IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT loan_id) >= 2"""
)

FIRST_MISSED_MONTH_COHORTS_SQL = (
    _WITH_SILVER
    + """SELECT CAST(date_trunc('month', first_missed_date) AS DATE) AS missed_month, count(*)::BIGINT AS rows,
       count(DISTINCT loan_id)::BIGINT AS loans FROM silver WHERE first_missed_date IS NOT NULL GROUP BY 1"""
)

CUSTOMER_ID_VARIANTS_SQL = """SELECT normal_id, count(DISTINCT Customer_ID)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM (SELECT Customer_ID, lower(regexp_replace(Customer_ID, '^\\s+|\\s+$', '', 'g')) AS normal_id
      FROM lms_loan_daily WHERE Customer_ID IS NOT NULL)
GROUP BY 1 HAVING count(DISTINCT Customer_ID) >= 2"""

_AMOUNT_BAD = "({c} IS NOT NULL AND (TRY_CAST({c} AS FLOAT) IS NULL OR lower(trim({c})) = 'nan'))"
_BAD_CHECKS = [
    ("loan_start_date", f"(loan_start_date IS NOT NULL AND {_iso_date('loan_start_date')} IS NULL)"),
    ("tenure", f"(tenure IS NOT NULL AND {_whole('tenure')} IS NULL)"),
    ("installment_num", f"(installment_num IS NOT NULL AND {_whole('installment_num')} IS NULL)"),
    *[(c, _AMOUNT_BAD.format(c=c)) for c in ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")],
    ("snapshot_date", f"(snapshot_date IS NULL OR {_iso_date('snapshot_date')} IS NULL)"),
]

SOURCE_ROW_QUARANTINE_SQL = """SELECT * FROM (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date,
         list_filter([{names}], lambda x: x IS NOT NULL) AS bad_columns
  FROM lms_loan_daily)
WHERE len(bad_columns) > 0""".format(
    names=", ".join(f"CASE WHEN coalesce({expr}, false) THEN '{name}' END" for name, expr in _BAD_CHECKS)
)

_LATEST = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY received_at DESC, update_id DESC) AS rn
    FROM lms_loan_updates WHERE {_iso_date('snapshot_date')} IS NOT NULL) WHERE rn = 1)"""

UPDATES_LATEST_VERSION_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"

LATE_UPDATE_REPORT_SQL = """SELECT update_id, loan_id, snapshot_date, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_late
FROM (SELECT DISTINCT ON (update_id) update_id, loan_id, received_at,
             {sd} AS snapshot_date FROM lms_loan_updates ORDER BY update_id)
WHERE snapshot_date IS NOT NULL
  AND epoch_us(received_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP)) > 35 * 86400000000""".format(
    sd=_iso_date("snapshot_date")
)

_MERGED = f"""{_LATEST},
merged AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date
  FROM lms_loan_daily e WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.loan_id = e.loan_id AND l.snapshot_date = e.snapshot_date)
  UNION ALL
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date FROM latest)"""

SILVER_UPSERT_FROM_UPDATES_SQL = (
    f"WITH {_MERGED}\n"
    + silver_sql(f"(SELECT * FROM merged WHERE snapshot_date IN ({WINDOW_DATES_SQL}))")
)

LABEL_STORE_CHANGE_REPORT_SQL = f"""WITH {_MERGED},
before AS (SELECT loan_id, snapshot_date, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS before_label
           FROM ({SILVER_WINDOW_SQL}) WHERE mob = 6 GROUP BY 1, 2),
after AS (SELECT loan_id, snapshot_date, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS after_label
          FROM ({silver_sql(f"(SELECT * FROM merged WHERE snapshot_date IN ({WINDOW_DATES_SQL}))")})
          WHERE mob = 6 GROUP BY 1, 2)
SELECT loan_id, snapshot_date, before_label, after_label
FROM before FULL OUTER JOIN after USING (loan_id, snapshot_date)
WHERE before_label IS DISTINCT FROM after_label"""

_LOOSE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST({c} AS DATE) END"

_DISPATCH = f"""r AS (
  SELECT *, {_LOOSE.format(c='start_date')} AS s, {_LOOSE.format(c='end_date')} AS e FROM run_requests),
st AS (
  SELECT r.*, CASE WHEN s IS NULL OR (job = 'backfill' AND e IS NULL) THEN 'invalid_date'
                   WHEN label_def_id IS NOT NULL AND label_def_id NOT IN (SELECT label_def_id FROM label_definitions)
                     THEN 'unknown_label_definition'
                   ELSE 'ok' END AS status,
              CASE WHEN job = 'backfill' THEN CAST(date_trunc('month', s) AS DATE) ELSE s END AS f
  FROM r)"""

RUN_REQUEST_DISPATCH_SQL = f"""WITH {_DISPATCH}
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN f END AS first_date,
       CASE WHEN status = 'ok' THEN CAST(CASE WHEN job = 'backfill'
            THEN greatest((year(e) * 12 + month(e)) - (year(f) * 12 + month(f)) + 1, 0) ELSE 1 END AS INTEGER) END AS n_dates,
       CASE WHEN status = 'ok' THEN strftime(f, '%Y_%m_%d') END AS date_token
FROM st"""

RUN_REQUEST_EXECUTION_SQL = f"""WITH {_DISPATCH},
d AS (
  SELECT request_id, job, label_def_id, f AS snapshot_date FROM st WHERE status = 'ok' AND job = 'snapshot'
  UNION ALL
  SELECT request_id, job, label_def_id, CAST(g AS DATE) AS snapshot_date
  FROM st, unnest(generate_series(CAST(f AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(g)
  WHERE status = 'ok' AND job = 'backfill' AND f <= e),
silver AS ({silver_sql('lms_loan_daily')}),
per AS (SELECT snapshot_date, mob, count(*) AS n FROM silver WHERE snapshot_date IS NOT NULL GROUP BY 1, 2),
per_date AS (SELECT snapshot_date, sum(n) AS n FROM per GROUP BY 1)
SELECT d.request_id, d.snapshot_date,
       CAST(coalesce(pd.n, 0) AS BIGINT) AS bronze_rows,
       CAST(CASE WHEN d.job = 'backfill' THEN coalesce(pd.n, 0) END AS BIGINT) AS silver_rows,
       CAST(CASE WHEN d.job = 'backfill' AND d.label_def_id IS NOT NULL
                 THEN coalesce((SELECT sum(p.n) FROM per p JOIN label_definitions ld ON p.mob = ld.mob
                                WHERE ld.label_def_id = d.label_def_id AND p.snapshot_date = d.snapshot_date), 0)
            END AS BIGINT) AS gold_rows
FROM d LEFT JOIN per_date pd USING (snapshot_date)"""

MONTH_CALENDAR_SQL = f"""SELECT request_id, CAST(d AS DATE) AS snapshot_date FROM (
  SELECT request_id, CAST(date_trunc('month', {_LOOSE.format(c='start_date')}) AS DATE) AS f,
         {_LOOSE.format(c='end_date')} AS e
  FROM run_requests WHERE job = 'backfill') r,
  LATERAL (SELECT unnest(generate_series(CAST(r.f AS TIMESTAMP), CAST(r.e AS TIMESTAMP), INTERVAL 1 MONTH)) AS d)
WHERE r.f IS NOT NULL AND r.e IS NOT NULL AND r.f <= r.e"""

BRONZE_CSV_ROUND_TRIP_SQL = BRONZE_WINDOW_SQL

ARREARS_SPELLS_SQL = (
    _WITH_SILVER
    + """, state AS (SELECT loan_id, snapshot_date AS d, max(dpd) AS dpd FROM silver GROUP BY 1, 2),
late AS (SELECT * FROM state WHERE dpd IS NULL OR dpd > 0),
marked AS (SELECT l.*, (p.loan_id IS NULL)::INT AS opens
           FROM late l LEFT JOIN late p ON p.loan_id = l.loan_id AND p.d = l.d - INTERVAL 1 MONTH),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY loan_id ORDER BY d) AS spell_no FROM marked),
spells AS (SELECT loan_id, spell_no::INT AS spell_no, min(d) AS first_date, max(d) AS last_date,
                  count(*)::INT AS months, max(dpd) AS worst_dpd FROM numbered GROUP BY 1, 2)
SELECT s.*, CASE WHEN last_date = DATE '2024-12-01' THEN 'open' WHEN n.loan_id IS NOT NULL THEN 'cured' ELSE 'left' END AS outcome
FROM spells s LEFT JOIN state n ON n.loan_id = s.loan_id AND n.d = s.last_date + INTERVAL 1 MONTH"""
)

BALANCE_ROLL_FORWARD_SQL = (
    _WITH_SILVER
    + f""", ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY balance DESC, paid_amt DESC) AS r FROM silver),
held AS (SELECT loan_id, snapshot_date AS d, CAST(round(balance::DOUBLE * 100) AS HUGEINT) AS balance,
                CAST(round(paid_amt::DOUBLE * 100) AS HUGEINT) AS paid FROM ranked WHERE r = 1),
sides AS (SELECT coalesce(n.d, p.d + INTERVAL 1 MONTH)::DATE AS d, p.balance AS before, n.balance AS after, n.paid
          FROM held n FULL JOIN held p ON n.loan_id = p.loan_id AND n.d = p.d + INTERVAL 1 MONTH),
sums AS (SELECT d, coalesce(sum(before), 0) AS opening, coalesce(sum(after) FILTER (before IS NULL), 0) AS joined,
                coalesce(sum(before) FILTER (after IS NULL), 0) AS left_book,
                coalesce(sum(paid) FILTER (before IS NOT NULL AND after IS NOT NULL), 0) AS repaid,
                coalesce(sum(after), 0) AS closing FROM sides GROUP BY 1),
moved AS (SELECT c.snapshot_date, coalesce(opening, 0) AS opening, coalesce(joined, 0) AS joined, coalesce(left_book, 0) AS left_book,
                 coalesce(repaid, 0) AS repaid, coalesce(closing, 0) AS closing
          FROM {_CALENDAR} c LEFT JOIN sums ON d = c.snapshot_date WHERE c.snapshot_date > DATE '2023-01-01')
SELECT snapshot_date, (opening * 0.01)::DECIMAL(28, 2) AS opening, (joined * 0.01)::DECIMAL(28, 2) AS joined,
       (left_book * 0.01)::DECIMAL(28, 2) AS left_book, (repaid * 0.01)::DECIMAL(28, 2) AS repaid,
       ((closing - opening - joined + left_book + repaid) * 0.01)::DECIMAL(28, 2) AS unexplained,
       (closing * 0.01)::DECIMAL(28, 2) AS closing
FROM moved"""
)

BORROWER_HISTORY_AT_ORIGINATION_SQL = (
    _WITH_SILVER
    + f""", fresh AS (SELECT DISTINCT loan_id, Customer_ID, loan_start_date FROM silver
                      WHERE mob = 0 AND snapshot_date = loan_start_date AND Customer_ID IS NOT NULL),
labels AS (SELECT loan_id, max(label) AS label FROM ({GOLD_WINDOW_SQL}) GROUP BY 1)
SELECT f.loan_id, f.Customer_ID, f.loan_start_date, count(DISTINCT h.loan_id)::BIGINT AS prior_loans,
       (count(DISTINCT h.loan_id) FILTER (h.dpd >= 30))::BIGINT AS prior_bad_loans, max(h.dpd) AS worst_prior_dpd,
       date_diff('month', min(h.snapshot_date), f.loan_start_date)::INT AS months_known, any_value(l.label) AS label
FROM fresh f LEFT JOIN silver h ON h.Customer_ID = f.Customer_ID AND h.snapshot_date < f.loan_start_date
LEFT JOIN labels l ON l.loan_id = f.loan_id GROUP BY 1, 2, 3"""
)

_AS_OF = """SELECT TIMESTAMPTZ '{moment} 00:00:00+00' AS as_of, loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM ({silver}) WHERE mob = 6"""


def _labels_at(moment: str) -> str:
    known = f"(SELECT * FROM lms_loan_updates WHERE received_at <= TIMESTAMPTZ '{moment} 00:00:00+00')"
    merged = f"WITH {_MERGED.replace('FROM lms_loan_updates', f'FROM {known}')} SELECT * FROM merged WHERE snapshot_date IN ({WINDOW_DATES_SQL})"
    return _AS_OF.format(moment=moment, silver=silver_sql(f"({merged})"))


LABELS_AS_KNOWN_ON_SQL = "\nUNION ALL\n".join(_labels_at(d) for d in ("2025-06-01", "2025-07-01", "2025-08-15", "2025-12-01"))

LOAN_HISTORY_LOOKUP_SQL = (
    _WITH_SILVER + "SELECT * FROM silver WHERE loan_id IN ('LN000000007', 'LN000000042', 'LN000000123', 'LN999999999')"
)

DEFAULT_SURVIVAL_CURVE_SQL = (
    _WITH_SILVER
    + """, aged AS (SELECT s.*, date_diff('month', min(loan_start_date) OVER (PARTITION BY loan_id), snapshot_date) AS age FROM silver s),
watched AS (SELECT loan_id, min(age) AS entry, coalesce(min(age) FILTER (dpd >= 30), max(age)) AS leaves,
                   count(*) FILTER (dpd >= 30) > 0 AS defaulted
            FROM aged WHERE age IS NOT NULL GROUP BY 1),
ages AS (SELECT DISTINCT age FROM aged),
risk AS (SELECT age, count(*) AS at_risk, count(*) FILTER (defaulted AND leaves = age) AS defaults
         FROM ages JOIN watched ON entry < age AND age <= leaves GROUP BY 1)
SELECT a.age::INT AS age, a.at_risk, a.defaults, product(1 - b.defaults / b.at_risk) AS survival,
       CASE WHEN bool_or(b.defaults = b.at_risk) THEN 0 ELSE product(1 - b.defaults / b.at_risk) *
            sqrt(sum(b.defaults / nullif(b.at_risk::DOUBLE * (b.at_risk - b.defaults), 0))) END AS std_error
FROM risk a JOIN risk b ON b.age <= a.age GROUP BY 1, 2, 3"""
)

PAYMENT_ALLOCATION_SQL = f"""WITH terms AS (
  SELECT loan_id, max({_whole('tenure')})::HUGEINT AS n,
         floor(max(TRY_CAST(loan_amt AS DECIMAL(24, 4))) * 100)::HUGEINT AS t
  FROM lms_loan_daily GROUP BY 1),
paid AS (
  SELECT *, sum(amount_cents) OVER (PARTITION BY loan_id ORDER BY paid_on, payment_id)::HUGEINT AS after
  FROM (SELECT DISTINCT * FROM loan_payments)),
moved AS (
  SELECT loan_id, payment_id, amount_cents, sign(amount_cents) AS way, n, t,
         least(after, after - amount_cents) AS low, greatest(after, after - amount_cents) AS high
  FROM paid LEFT JOIN terms USING (loan_id)),
parts AS (
  SELECT loan_id, payment_id, amount_cents, i AS installment,
         way * greatest(least(high, t * i // n) - greatest(low, t * (i - 1) // n), 0) AS cents
  FROM moved, unnest(generate_series(1, n::BIGINT)) AS s(i) WHERE n > 0 AND t > 0),
settled AS (SELECT payment_id, sum(cents) AS cents FROM parts GROUP BY 1)
SELECT loan_id, payment_id, installment::INT AS installment, cents::BIGINT AS cents FROM parts WHERE cents <> 0
UNION ALL
SELECT loan_id, payment_id, 0, (amount_cents - coalesce(cents, 0))::BIGINT
FROM moved LEFT JOIN settled USING (payment_id) WHERE amount_cents <> coalesce(cents, 0)"""

PORTFOLIO_DRIFT_SQL = (
    _WITH_SILVER
    + """, long AS (
  SELECT snapshot_date, unnest(['loan_amt', 'tenure', 'mob', 'balance']) AS characteristic,
         unnest([loan_amt::DOUBLE, tenure::DOUBLE, mob::DOUBLE, balance::DOUBLE]) AS v FROM silver),
base AS (SELECT characteristic, v, count(*) OVER (PARTITION BY characteristic ORDER BY v) AS upto,
                count(*) OVER (PARTITION BY characteristic) AS n FROM long WHERE snapshot_date = DATE '2023-01-01'),
cuts AS (SELECT DISTINCT characteristic, min(v) AS cut FROM base, range(1, 10) r(k) WHERE 10 * upto >= k * n GROUP BY characteristic, k),
edges AS (SELECT characteristic, cut AS upper, lag(cut, 1, '-infinity'::DOUBLE) OVER (PARTITION BY characteristic ORDER BY cut) AS lower FROM cuts
          UNION ALL SELECT characteristic, 'infinity'::DOUBLE, max(cut) FROM cuts GROUP BY 1),
shares AS (SELECT l.snapshot_date, characteristic, e.upper,
                  coalesce(nullif(count(*) FILTER (v > lower AND v <= e.upper) / count(*), 0), 0.0001) AS share
           FROM long l JOIN edges e USING (characteristic) GROUP BY 1, 2, 3)
SELECT q.snapshot_date, q.characteristic, sum((q.share - p.share) * ln(q.share / p.share)) AS stability_index
FROM shares q JOIN shares p USING (characteristic, upper) WHERE p.snapshot_date = DATE '2023-01-01' GROUP BY 1, 2"""
)

EXTRACT_SCHEMA_DRIFT_SQL = f"""WITH long AS (
  UNPIVOT (SELECT snapshot_date::DATE AS snapshot_date, coalesce('=' || trim(COLUMNS(* EXCLUDE (snapshot_date))), '') FROM ({BRONZE_WINDOW_SQL}))
  ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME column_name VALUE v),
kinds AS (
  SELECT snapshot_date, column_name, CASE WHEN v = '' THEN NULL
    WHEN regexp_full_match(v, '=-?(0|[1-9][0-9]*)') THEN 'integer'
    WHEN regexp_full_match(v, '=-?(0|[1-9][0-9]*)[.][0-9]+') OR lower(v) = '=nan' THEN 'decimal'
    WHEN regexp_full_match(v, '=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v[2:] AS DATE) IS NOT NULL THEN 'date'
    ELSE 'text' END AS kind FROM long),
counts AS (
  SELECT snapshot_date, column_name, count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'decimal') AS decimals,
         count(*) FILTER (kind = 'date') AS dates, count(*) FILTER (kind = 'text') AS texts FROM kinds GROUP BY 1, 2),
typed AS (
  SELECT *, CASE WHEN integers + decimals + dates + texts = 0 THEN 'empty' WHEN texts > 0 OR (dates > 0 AND integers + decimals > 0) THEN 'text'
                 WHEN dates > 0 THEN 'date' WHEN decimals > 0 THEN 'decimal' ELSE 'integer' END AS type FROM counts),
paired AS (SELECT *, lag(type) OVER (PARTITION BY column_name ORDER BY snapshot_date) AS before FROM typed)
SELECT snapshot_date, column_name, type,
       CASE WHEN before IS NULL THEN 'first' WHEN before = type THEN 'same' WHEN before = 'empty' THEN 'appeared'
            WHEN type = 'empty' THEN 'vanished' ELSE 'retyped' END AS change, integers, decimals, dates, texts
FROM paired"""

_NAMED_PARTS = """parts AS (
  SELECT Customer_ID, pos, piece[pos] AS part, lower(regexp_replace(piece[pos], '^\\s+|\\s+$', '', 'g')) AS name
  FROM (SELECT Customer_ID, piece, unnest(range(1, len(piece) + 1)) AS pos
        FROM (SELECT DISTINCT Customer_ID, string_split(Customer_ID, ';') AS piece FROM silver WHERE Customer_ID IS NOT NULL)))"""

RETIRED_BORROWER_ERASURE_SQL = (
    _WITH_SILVER
    + f""", {_NAMED_PARTS},
retired AS (SELECT name FROM parts JOIN silver USING (Customer_ID) WHERE name <> '' GROUP BY 1 HAVING max(snapshot_date) < DATE '2023-12-01'),
shortened AS (
  SELECT Customer_ID, CASE WHEN bool_or(r.name IS NULL AND p.name <> '')
                           THEN string_agg(part, ';' ORDER BY pos) FILTER (r.name IS NULL) END AS kept
  FROM parts p LEFT JOIN retired r USING (name) GROUP BY 1 HAVING bool_or(r.name IS NOT NULL)),
stored AS (
  SELECT unnest(CASE WHEN mob = 6 THEN ['bronze', 'silver', 'gold'] ELSE ['bronze', 'silver'] END) AS layer, snapshot_date, Customer_ID
  FROM silver)
SELECT layer, snapshot_date, CASE WHEN h.Customer_ID IS NULL THEN s.Customer_ID ELSE h.kept END AS Customer_ID, count(*)::BIGINT AS rows
FROM stored s LEFT JOIN shortened h ON s.Customer_ID = h.Customer_ID GROUP BY 1, 2, 3"""
)

# Query name -> reference SQL.
ORACLE_SQL = {
    "labels_as_known_on": LABELS_AS_KNOWN_ON_SQL,
    "loan_history_lookup": LOAN_HISTORY_LOOKUP_SQL,
    "default_survival_curve": DEFAULT_SURVIVAL_CURVE_SQL,
    "payment_allocation": PAYMENT_ALLOCATION_SQL,
    "portfolio_drift": PORTFOLIO_DRIFT_SQL,
    "extract_schema_drift": EXTRACT_SCHEMA_DRIFT_SQL,
    "arrears_spells": ARREARS_SPELLS_SQL,
    "balance_roll_forward": BALANCE_ROLL_FORWARD_SQL,
    "borrower_history_at_origination": BORROWER_HISTORY_AT_ORIGINATION_SQL,
    "bronze_ingest": BRONZE_ONE_DATE_SQL,
    "silver_loan_daily": SILVER_ONE_DATE_SQL,
    "gold_label_store": GOLD_ONE_DATE_SQL,
    "medallion_backfill": GOLD_WINDOW_SQL,
    "single_snapshot_job": SINGLE_SNAPSHOT_SQL,
    "vintage_analysis": VINTAGE_ANALYSIS_SQL,
    "label_store_row_count": LABEL_STORE_ROW_COUNT_SQL,
    "label_store_preview": LABEL_STORE_PREVIEW_SQL,
    "label_store_per_definition": LABEL_STORE_PER_DEFINITION_SQL,
    "run_request_dispatch": RUN_REQUEST_DISPATCH_SQL,
    "run_request_execution": RUN_REQUEST_EXECUTION_SQL,
    "month_calendar": MONTH_CALENDAR_SQL,
    "bronze_csv_round_trip": BRONZE_CSV_ROUND_TRIP_SQL,
    "snapshot_row_counts": SNAPSHOT_ROW_COUNTS_SQL,
    "final_installment_bads": FINAL_INSTALLMENT_BADS_SQL,
    "source_row_quarantine": SOURCE_ROW_QUARANTINE_SQL,
    "updates_latest_version": UPDATES_LATEST_VERSION_SQL,
    "silver_upsert_from_updates": SILVER_UPSERT_FROM_UPDATES_SQL,
    "late_update_report": LATE_UPDATE_REPORT_SQL,
    "vintage_curve_by_origination_month": VINTAGE_CURVE_BY_ORIGINATION_MONTH_SQL,
    "bad_rate_curves_by_threshold": BAD_RATE_CURVES_BY_THRESHOLD_SQL,
    "label_rate_by_snapshot": LABEL_RATE_BY_SNAPSHOT_SQL,
    "delinquency_bucket_summary": DELINQUENCY_BUCKET_SUMMARY_SQL,
    "roll_rate_matrix": ROLL_RATE_MATRIX_SQL,
    "cure_rate_by_snapshot": CURE_RATE_BY_SNAPSHOT_SQL,
    "ever_bad_curve": EVER_BAD_CURVE_SQL,
    "time_to_first_default": TIME_TO_FIRST_DEFAULT_SQL,
    "portfolio_summary_by_snapshot": PORTFOLIO_SUMMARY_BY_SNAPSHOT_SQL,
    "origination_volume_by_month": ORIGINATION_VOLUME_BY_MONTH_SQL,
    "customer_exposure_latest": CUSTOMER_EXPOSURE_LATEST_SQL,
    "customer_label_summary": CUSTOMER_LABEL_SUMMARY_SQL,
    "panel_gap_report": PANEL_GAP_REPORT_SQL,
    "duplicate_snapshot_report": DUPLICATE_SNAPSHOT_REPORT_SQL,
    "installment_sequence_anomalies": INSTALLMENT_SEQUENCE_ANOMALIES_SQL,
    "top_customers_by_arrears": TOP_CUSTOMERS_BY_ARREARS_SQL,
    "distinct_customers_by_snapshot": DISTINCT_CUSTOMERS_BY_SNAPSHOT_SQL,
    "write_off_candidates": WRITE_OFF_CANDIDATES_SQL,
    "label_store_change_report": LABEL_STORE_CHANGE_REPORT_SQL,
    "payment_coverage_by_snapshot": PAYMENT_COVERAGE_BY_SNAPSHOT_SQL,
    "credit_balance_report": CREDIT_BALANCE_REPORT_SQL,
    "bad_rate_by_tenure_and_mob": BAD_RATE_BY_TENURE_AND_MOB_SQL,
    "label_rate_by_amount_band": LABEL_RATE_BY_AMOUNT_BAND_SQL,
    "borderline_labels": BORDERLINE_LABELS_SQL,
    "label_definition_agreement": LABEL_DEFINITION_AGREEMENT_SQL,
    "concurrent_loans_per_customer": CONCURRENT_LOANS_PER_CUSTOMER_SQL,
    "first_missed_month_cohorts": FIRST_MISSED_MONTH_COHORTS_SQL,
    "customer_id_variants": CUSTOMER_ID_VARIANTS_SQL,
    "retired_borrower_erasure": RETIRED_BORROWER_ERASURE_SQL,
}
