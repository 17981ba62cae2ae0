WITH d AS (SELECT DISTINCT ON (lsn) * FROM wal_changes)
SELECT xid, max(commit_ts) AS commit_ts, count(*) AS n_changes, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
  list(lsn ORDER BY lsn) AS lsns, list(op ORDER BY lsn) AS ops, list_sort(list_distinct(list(table_name))) AS tables
FROM d GROUP BY xid
