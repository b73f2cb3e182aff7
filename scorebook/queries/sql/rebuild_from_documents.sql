SELECT person_uuid, $person_figures FROM ($person_balls) GROUP BY ALL
