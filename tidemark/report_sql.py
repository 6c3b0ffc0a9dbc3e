"""Reference SQL (DuckDB dialect) for reports, stated independently of the Spark
code. It reads the job's own tables: ``normalised`` (rows of every file),
``attempts`` (the load audit), ``current``, ``history``, ``quality`` and ``diff``, and the
feed's tables under their names. The tests run both and compare."""

_NET = "CAST(sum(CASE WHEN type = 'entrada' THEN amount ELSE -amount END) AS DECIMAL(38,2))"
_IN = "CAST(sum(amount) FILTER (type = 'entrada') AS DECIMAL(38,2))"
_OUT = "CAST(sum(amount) FILTER (type = 'salida') AS DECIMAL(38,2))"
_DATA = "client_id, date, product, type, fund, amount, description, commercial_name"

#: Successful loads in order, each with the file of the load before it.
_LOADS = """loads AS (SELECT load_id, snapshot_date, file_name, lag(file_name) OVER (ORDER BY load_id) AS before_file,
  row_number() OVER (ORDER BY load_id) AS n FROM attempts WHERE status = 'SUCCESS')"""

#: Corrections with the version that each one replaced.
_PAIRS = """pairs AS (SELECT u.*, p.row_hash AS old_hash, p.operation AS old_operation, p.load_id AS old_load,
    p.previous_row_hash AS older_hash, p.amount AS old_amount, p.description AS old_description, p.commercial_name AS old_name
  FROM history u JOIN history p ON p.row_hash = u.previous_row_hash AND p.valid_to = u.valid_from AND p.operation <> 'DELETE'
  WHERE u.operation = 'UPDATE')"""

REPORT_SQL = {
    "current_overview": f"""SELECT count(*), count(DISTINCT client_id), min(date), max(date),
        100.0::DOUBLE * count(*) FILTER (type = 'entrada') / nullif(count(*), 0), {_NET} FROM current""",
    "net_by_product": f"SELECT product, count(*), {_IN}, {_OUT}, {_NET} FROM current GROUP BY product",
    "net_by_fund": f"SELECT fund, count(*), {_NET} FROM current GROUP BY fund",
    "volume_by_entity": f"""SELECT coalesce(commercial_name, '(no informado)') AS entity, count(*),
        CAST(sum(abs(amount)) AS DECIMAL(38,2)), {_NET} FROM current GROUP BY entity""",
    "client_net_split": f"""SELECT count(*) FILTER (net > 0), count(*) FILTER (net < 0)
        FROM (SELECT {_NET} AS net FROM current GROUP BY client_id)""",
    "daily_flow": f"SELECT date, dayname(date), count(*), {_NET} FROM current GROUP BY date",
    "quality_impact": f"""SELECT count(*) FILTER (amount < 0), CAST(coalesce(sum(amount) FILTER (amount < 0), 0) AS DECIMAL(38,2)), {_NET},
        CAST({_NET} - 2 * coalesce(sum(amount) FILTER (amount < 0), 0) AS DECIMAL(38,2)), count(*) - count(amount),
        (count(*) - count(amount)) * (CAST(sum(abs(amount)) AS DOUBLE) / nullif(count(amount), 0)),
        100.0::DOUBLE * (count(*) - count(commercial_name)) / nullif(count(*), 0) FROM current""",
    "amount_histogram": """SELECT CAST(floor(amount / 5000000) AS BIGINT) * 5 AS low, count(*) FROM current
        WHERE amount IS NOT NULL GROUP BY low""",
    "changes_by_date": """SELECT load_id, date, count(*) FILTER (operation = 'DELETE'), count(*) FILTER (operation = 'UPDATE'),
        count(*) FILTER (operation = 'INSERT') FROM history GROUP BY load_id, date""",
    "client_change_log": """SELECT load_id, client_id, count(*) FILTER (operation = 'INSERT'), count(*) FILTER (operation = 'UPDATE'),
        count(*) FILTER (operation = 'DELETE') FROM history GROUP BY load_id, client_id""",
    "late_arrivals": f"""WITH {_LOADS} SELECT l.load_id,
        100.0::DOUBLE * count(*) FILTER (operation = 'INSERT' AND date < snapshot_date) / nullif(count(*) FILTER (operation = 'INSERT'), 0),
        count(DISTINCT client_id), (SELECT count(DISTINCT client_id) FROM normalised x WHERE x.file_name = l.before_file)
        FROM loads l LEFT JOIN history h ON h.load_id = l.load_id WHERE n > 1 GROUP BY l.load_id, l.before_file""",
    "snapshot_totals": f"""WITH {_LOADS} SELECT load_id, snapshot_date, count(*), {_IN}, {_OUT}, {_NET}
        FROM loads JOIN normalised USING (file_name) GROUP BY load_id, snapshot_date""",
    "churn_by_product": f"""WITH {_LOADS}, {_PAIRS}, fate AS (SELECT l.load_id, b.product,
          b.row_hash IN (SELECT row_hash FROM normalised a WHERE a.file_name = l.file_name) AS stays,
          EXISTS (SELECT 1 FROM pairs p WHERE p.load_id = l.load_id AND p.old_hash = b.row_hash) AS corrected
          FROM loads l JOIN normalised b ON b.file_name = l.before_file)
        SELECT load_id, product, count(*), 100.0::DOUBLE * count(*) FILTER (stays) / count(*),
          100.0::DOUBLE * count(*) FILTER (NOT stays AND corrected) / count(*),
          100.0::DOUBLE * count(*) FILTER (NOT stays AND NOT corrected) / count(*) FROM fate GROUP BY load_id, product""",
    "reconcile": f"""WITH {_LOADS} SELECT l.load_id, rows_read,
          (SELECT count(*) FROM normalised a WHERE a.file_name = l.file_name
            AND a.row_hash NOT IN (SELECT row_hash FROM normalised b WHERE b.file_name = l.before_file)),
          (SELECT count(*) FROM normalised b WHERE b.file_name = l.before_file
            AND b.row_hash NOT IN (SELECT row_hash FROM normalised a WHERE a.file_name = l.file_name)),
          (SELECT count(*) FROM normalised a WHERE a.file_name = l.file_name
            AND a.row_hash IN (SELECT row_hash FROM normalised b WHERE b.file_name = l.before_file)),
          (SELECT count(*) FROM history h WHERE operation <> 'DELETE' AND h.valid_from <= l.snapshot_date
            AND (valid_to IS NULL OR valid_to > l.snapshot_date)), true
        FROM loads l JOIN attempts USING (load_id)""",
    "correction_magnitude": f"""WITH {_PAIRS} SELECT load_id, count(*), median(CAST(abs(amount - old_amount) AS DOUBLE)),
        median(CAST(abs(old_amount) AS DOUBLE)), count(*) FILTER (amount > old_amount), count(*) FILTER (amount < old_amount),
        count(*) FILTER (sign(amount) <> sign(old_amount)) FROM pairs WHERE amount <> old_amount GROUP BY load_id""",
    "corrected_fields": f"""WITH {_PAIRS} SELECT load_id, count(*), count(*) FILTER (amount IS DISTINCT FROM old_amount),
        count(*) FILTER (description IS DISTINCT FROM old_description), count(*) FILTER (commercial_name IS DISTINCT FROM old_name),
        count(*) FILTER (amount IS DISTINCT FROM old_amount AND description IS DISTINCT FROM old_description),
        count(*) FILTER (old_amount IS NULL AND amount IS NOT NULL), count(*) FILTER (old_amount IS NOT NULL AND amount IS NULL)
        FROM pairs GROUP BY load_id""",
    "reverted_corrections": f"""WITH {_PAIRS} SELECT u.load_id, u.old_load, {', '.join('u.' + c for c in _DATA.split(', '))}
        FROM pairs u JOIN pairs p ON p.row_hash = u.old_hash AND p.load_id = u.old_load WHERE p.old_hash = u.row_hash""",
    "version_lineage": f"""WITH RECURSIVE {_PAIRS}, chain AS (
          SELECT row_hash AS top, load_id AS top_load, row_hash, load_id, valid_from, 1 AS versions
          FROM history WHERE operation <> 'DELETE' AND valid_to IS NULL
          UNION ALL SELECT top, top_load, p.row_hash, p.load_id, p.valid_from, versions + 1
          FROM chain c JOIN pairs u ON u.row_hash = c.row_hash AND u.load_id = c.load_id
          JOIN history p ON p.row_hash = u.old_hash AND p.load_id = u.old_load AND p.operation <> 'DELETE')
        SELECT {', '.join('h.' + c for c in _DATA.split(', '))}, h.valid_from, max(versions), min(c.valid_from)
        FROM chain c JOIN history h ON h.row_hash = top AND h.load_id = top_load AND h.operation <> 'DELETE' GROUP BY h.row_hash, h.load_id, h.client_id, h.date, h.product, h.type, h.fund, h.amount, h.description, h.commercial_name, h.valid_from""",
    "state_as_of": f"""WITH {_LOADS} SELECT {_DATA}, h.valid_from FROM history h
        WHERE operation <> 'DELETE' AND h.valid_from <= DATE '2025-03-06' AND (valid_to IS NULL OR valid_to > DATE '2025-03-06')""",
    "key_sensitivity": f"""WITH {_LOADS}, moved AS (
          SELECT l.load_id, 1 AS gone, 0 AS came, b.* FROM loads l JOIN normalised b ON b.file_name = l.before_file
          WHERE b.row_hash NOT IN (SELECT row_hash FROM normalised a WHERE a.file_name = l.file_name)
          UNION ALL SELECT l.load_id, 0, 1, a.* FROM loads l JOIN normalised a ON a.file_name = l.file_name
          WHERE n > 1 AND a.row_hash NOT IN (SELECT row_hash FROM normalised b WHERE b.file_name = l.before_file)),
        keyed AS (SELECT load_id, key_name, gone, came, list_transform(key_columns, lambda c: CASE c WHEN 'client_id' THEN client_id
            WHEN 'date' THEN CAST(date AS VARCHAR) WHEN 'product' THEN product WHEN 'fund' THEN fund WHEN 'type' THEN type
            WHEN 'description' THEN description WHEN 'commercial_name' THEN commercial_name WHEN 'amount' THEN CAST(amount AS VARCHAR) END) AS k
          FROM moved, key_candidate),
        sides AS (SELECT load_id, key_name, sum(gone) AS m, sum(came) AS n FROM keyed
          WHERE len(list_filter(k, lambda v: v IS NULL)) = 0 GROUP BY load_id, key_name, k)
        SELECT l.load_id, c.key_name, count(*) FILTER (s.m = 1 AND s.n = 1),
          CAST(coalesce(sum(s.m * s.n) FILTER (s.m * s.n > 1), 0) AS BIGINT)
        FROM loads l CROSS JOIN key_candidate c LEFT JOIN sides s ON s.load_id = l.load_id AND s.key_name = c.key_name
        WHERE l.n > 1 GROUP BY l.load_id, c.key_name""",
    "profile_date_range": "SELECT count(*) - count(date), min(date), max(date) FROM normalised",
    "value_coverage": """SELECT file_name, measure, n, count(*) FROM (
          SELECT file_name, 'products_per_entity' AS measure, count(DISTINCT product) AS n FROM normalised
          WHERE commercial_name IS NOT NULL GROUP BY file_name, commercial_name
          UNION ALL SELECT file_name, 'entities_per_client', count(DISTINCT commercial_name) FROM normalised
          WHERE client_id IS NOT NULL GROUP BY file_name, client_id) GROUP BY ALL""",
    "snapshot_date": """SELECT l.file_name, max(date), count(date), count(n.file_name) - count(date)
        FROM landing_file l LEFT JOIN normalised n USING (file_name) GROUP BY l.file_name""",
    "dq_row_rules": """SELECT file_name, rule_name, severity, bad, total, 100.0::DOUBLE * bad / total FROM (
          SELECT file_name, rule_name, severity, count(*) AS total, count(*) FILTER (CASE check_kind
            WHEN 'not_null' THEN (CASE column_name WHEN 'client_id' THEN client_id WHEN 'date' THEN CAST(date AS VARCHAR)
              WHEN 'product' THEN product WHEN 'fund' THEN fund WHEN 'type' THEN type WHEN 'description' THEN description
              WHEN 'commercial_name' THEN commercial_name WHEN 'amount' THEN CAST(amount AS VARCHAR) END) IS NULL
            WHEN 'not_negative' THEN amount < 0 WHEN 'not_zero' THEN amount = 0 END) AS bad
          FROM normalised, quality_rule WHERE scope = 'row' GROUP BY ALL)""",
    "change_offsetting": f"""WITH {_LOADS}, sides AS (
        SELECT l.load_id, l.n, x.product, x.client_id, CASE WHEN type = 'entrada' THEN amount ELSE -amount END AS flow, 
          x.file_name = l.file_name AS after FROM loads l JOIN normalised x ON x.file_name IN (l.file_name, l.before_file)),
      grouped AS (SELECT load_id, level, g, coalesce(sum(flow) FILTER (after), 0) - coalesce(sum(flow) FILTER (NOT after), 0) AS change
        FROM (SELECT *, 'total' AS level, NULL AS g FROM sides UNION ALL SELECT *, 'product', product FROM sides
          UNION ALL SELECT *, 'client', client_id FROM sides) WHERE n > 1 GROUP BY load_id, level, g)
      SELECT load_id, level, count(*), count(*) FILTER (change <> 0), CAST(sum(change) AS DECIMAL(38,2)),
        CAST(sum(abs(change)) AS DECIMAL(38,2)) FROM grouped GROUP BY load_id, level""",
    "month_net_bridge": f"""WITH {_LOADS}, {_PAIRS}, net AS (SELECT row_hash, date_trunc('month', date)::DATE AS month, product, amount,
          coalesce(CASE WHEN type = 'entrada' THEN amount ELSE -amount END, 0) AS net, file_name FROM normalised),
        parts AS (
          SELECT load_id, month, product, 'before' AS part, net, 0 AS missing FROM loads l JOIN net s ON s.file_name = l.before_file
          UNION ALL SELECT load_id, month, product, 'after', net, (amount IS NULL)::INT FROM loads JOIN net USING (file_name)
          UNION ALL SELECT load_id, date_trunc('month', date)::DATE, product, operation,
            coalesce(CASE WHEN type = 'entrada' THEN amount ELSE -amount END, 0), 0 FROM history
          UNION ALL SELECT load_id, date_trunc('month', date)::DATE, product, 'UPDATE',
            coalesce(CASE WHEN type = 'entrada' THEN -old_amount ELSE old_amount END, 0), 0 FROM pairs)
        SELECT load_id, snapshot_date, month, product, coalesce(sum(net) FILTER (part = 'before'), 0)::DECIMAL(38,2),
          coalesce(sum(net) FILTER (part = 'INSERT'), 0)::DECIMAL(38,2), coalesce(sum(net) FILTER (part = 'UPDATE'), 0)::DECIMAL(38,2),
          coalesce(-sum(net) FILTER (part = 'DELETE'), 0)::DECIMAL(38,2), coalesce(sum(net) FILTER (part = 'after'), 0)::DECIMAL(38,2),
          sum(missing) FROM parts JOIN loads USING (load_id) GROUP BY ALL""",
    "quality_issue_backlog": """WITH RECURSIVE versions AS (SELECT h.*, rule_name,
            coalesce(CASE check_kind WHEN 'not_null' THEN v IS NULL WHEN 'not_negative' THEN v::DOUBLE < 0 ELSE v::DOUBLE = 0 END, false) AS fails
          FROM (SELECT *, unnest(['client_id', 'date', 'product', 'type', 'fund', 'amount', 'description', 'commercial_name']) AS column_name,
              unnest([client_id, date::VARCHAR, product, type, fund, amount::VARCHAR, description, commercial_name]) AS v
            FROM history WHERE operation <> 'DELETE') h JOIN quality_rule USING (column_name)
          WHERE severity = 'WARNING' AND scope = 'row'),
        links AS (SELECT n.*, p.load_id AS before_load, p.fails AS before_fails FROM versions n LEFT JOIN versions p
          ON n.operation = 'UPDATE' AND p.rule_name = n.rule_name AND p.row_hash = n.previous_row_hash AND p.valid_to = n.valid_from),
        walk AS (SELECT rule_name, load_id AS opened, valid_from AS opened_on, row_hash, load_id, valid_from, valid_to, fails
            FROM links WHERE fails AND NOT coalesce(before_fails, false)
          UNION ALL SELECT w.rule_name, opened, opened_on, n.row_hash, n.load_id, n.valid_from, n.valid_to, n.fails
            FROM walk w JOIN links n ON n.rule_name = w.rule_name AND n.previous_row_hash = w.row_hash AND n.before_load = w.load_id
            WHERE w.fails),
        ends AS (SELECT * FROM walk w WHERE NOT fails OR NOT EXISTS (SELECT 1 FROM links n WHERE n.rule_name = w.rule_name
          AND n.previous_row_hash = w.row_hash AND n.before_load = w.load_id))
        SELECT opened, rule_name, count(*), count(*) FILTER (NOT fails), count(*) FILTER (fails AND valid_to IS NOT NULL),
          count(*) FILTER (fails AND valid_to IS NULL), avg(valid_from - opened_on) FILTER (NOT fails) FROM ends GROUP BY opened, rule_name""",
    "change_age": """SELECT load_id, operation, date_diff('day', date, valid_from) AS days_back, count(*) FROM history
        WHERE load_id > (SELECT min(load_id) FROM attempts WHERE status = 'SUCCESS') GROUP BY load_id, operation, days_back""",
    "client_running_net": f"""WITH days AS (SELECT client_id, date, CAST(coalesce({_NET}, 0) AS DECIMAL(38,2)) AS day_net FROM current
          WHERE date IS NOT NULL GROUP BY client_id, date)
        SELECT *, CAST(sum(day_net) OVER (PARTITION BY client_id ORDER BY date) AS DECIMAL(38,2)) FROM days""",
    "client_positions": f"""WITH {_LOADS} SELECT load_id, client_id, count(*), {_NET}
        FROM loads JOIN normalised USING (file_name) GROUP BY load_id, client_id""",
    "history_as_of_load": f"""SELECT row_hash, previous_row_hash, operation, {_DATA}, valid_from,
        CASE WHEN valid_to <= (SELECT snapshot_date FROM attempts WHERE load_id = 7) THEN valid_to END, load_id
        FROM history WHERE load_id <= 7""",
    "restored_rows": f"""WITH {_LOADS}, back AS (SELECT h.*, (SELECT arg_max(p.valid_to, p.load_id) FROM history p
            WHERE p.row_hash = h.row_hash AND p.operation <> 'DELETE' AND p.load_id < h.load_id) AS gone
          FROM history h WHERE operation <> 'DELETE')
        SELECT load_id, operation, (SELECT load_id FROM loads WHERE snapshot_date = gone), {_DATA} FROM back WHERE gone IS NOT NULL""",
    "profile_sign": """SELECT file_name, type, count(*) FILTER (amount < 0), count(*) FILTER (amount = 0), count(*) FILTER (amount > 0),
        count(*) - count(amount) FROM normalised GROUP BY file_name, type""",
    "state_series": f"""WITH {_LOADS}, spans AS (SELECT file_name, snapshot_date, lead(snapshot_date) OVER (ORDER BY load_id) AS next FROM loads),
        states AS (SELECT snapshot_date, any_value(next) AS next, count(*) AS n, {_NET} AS net FROM spans JOIN normalised USING (file_name)
          GROUP BY snapshot_date)
        SELECT CAST(day AS DATE), n, net, day = snapshot_date FROM states,
          unnest(generate_series(snapshot_date, coalesce(next - 1, snapshot_date), INTERVAL 1 DAY)) AS days(day)""",
    "rule_drift_alerts": f"""WITH {_LOADS}, rates AS (SELECT n, load_id, rule_name, 100.0::DOUBLE * failed_rows / total_rows AS pct
          FROM quality JOIN loads USING (load_id) WHERE severity = 'WARNING')
        SELECT a.load_id, a.rule_name, a.pct, b.pct, a.pct - b.pct FROM rates a JOIN rates b ON b.rule_name = a.rule_name AND b.n = a.n - 1
        WHERE abs(a.pct - b.pct) >= 0.5""",
    "repeated_key_fate": f"""WITH {_LOADS}, moves AS (
          SELECT l.load_id, b.client_id, b.date, b.product, b.fund, b.type, 1 AS held, coalesce(d.paired, false) AS corrected,
            NOT coalesce(d.paired, true) AS deleted, false AS inserted
          FROM loads l JOIN normalised b ON b.file_name = l.before_file
          LEFT JOIN diff d ON d.load_id = l.load_id AND d.row_hash = b.row_hash AND d.side = 'vanished'
          UNION ALL SELECT load_id, client_id, date, product, fund, type, 0, false, false, true FROM diff WHERE side = 'appeared' AND NOT paired),
        keys AS (SELECT load_id, sum(held) AS held, count(*) FILTER (corrected) AS corrected, count(*) FILTER (deleted) AS deleted,
          count(*) FILTER (inserted) AS inserted FROM moves GROUP BY load_id, client_id, date, product, fund, type)
        SELECT load_id, held, held - corrected - deleted, corrected, deleted, inserted, count(*) FROM keys WHERE held > 1 GROUP BY ALL""",
    "published_reports": " UNION ALL ".join(f"""(WITH {_LOADS} SELECT load_id, snapshot_date, '{d}', CAST({d} AS VARCHAR) AS value, count(*),
        {_IN}, {_OUT}, {_NET}, count(*) - count(amount) FROM loads JOIN normalised USING (file_name) GROUP BY load_id, snapshot_date, value)"""
                                            for d in ("product", "fund", "commercial_name", "date")),
}
