SELECT delivery_seq, legal, faced, bat = 0 AND ext = 0 AS dot, innings_charge, over_charge,
       credited AS bowler_wicket, wides, noballs, byes, legbyes, penalty
FROM ($scored)
