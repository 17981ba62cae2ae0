SELECT connector_id, arg_max(last_offset, commit_seq) AS last_offset, arg_max(updated_at, commit_seq) AS updated_at,
  max(commit_seq) AS commit_seq, count(*) AS n_commits
FROM offset_commits GROUP BY connector_id
