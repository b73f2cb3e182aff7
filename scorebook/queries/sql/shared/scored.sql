-- The deliveries with every scoring rule applied.
SELECT *,
       coalesce(lower(trim(extras_type, $space)), '') AS extra,
       coalesce(lower(trim(wicket_type, $space)), '') AS how_out,
       coalesce(runs_batter, 0) AS bat,
       coalesce(runs_extras, 0) AS ext,
       extra NOT LIKE '%wides%' AND extra NOT LIKE '%noballs%' AS legal,
       extra NOT LIKE '%wides%' AS faced,
       CASE WHEN extra IN ('byes', 'legbyes', 'leg byes') THEN runs_batter
            ELSE runs_batter + runs_extras END AS innings_charge,
       CASE WHEN extra LIKE '%byes%' AND extra NOT LIKE '%noballs%' THEN bat ELSE bat + ext END AS over_charge,
       coalesce(wicket, 0) = 1
           AND how_out NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field') AS credited,
       CASE WHEN extra LIKE '%wides%' THEN ext ELSE 0 END AS wides,
       CASE WHEN extra LIKE '%noballs%' THEN 1 ELSE 0 END AS noballs,
       CASE WHEN extra LIKE '%byes%' AND extra NOT LIKE '%legbyes%' THEN greatest(ext - noballs, 0)
            ELSE 0 END AS byes,
       CASE WHEN extra LIKE '%legbyes%' THEN greatest(ext - noballs, 0) ELSE 0 END AS legbyes,
       CASE WHEN extra LIKE '%penalty%' THEN ext ELSE 0 END AS penalty
FROM ball_by_ball
