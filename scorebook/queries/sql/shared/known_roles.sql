('Batter', 'Opening Batter', 'Top order Batter', 'Middle order Batter', 'Wicketkeeper Batter',
 'Bowler', 'Allrounder', 'Batting Allrounder', 'Bowling Allrounder')
