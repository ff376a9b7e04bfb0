SELECT * FROM (${moves_of_merchants}) WHERE 100 * abs(t1 - t0) > 35 * t0
