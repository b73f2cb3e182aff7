-- The deliveries without later copies of a numbered ball, and the runs that count towards a result.
SELECT *, coalesce(runs_batter + runs_extras, runs_total, 0) AS deciding_runs
FROM ($scored) ANTI JOIN (FROM ($validate_deliveries) WHERE reason = 'repeated') USING (delivery_seq)
