SELECT * FROM checkins WHERE list_count(map_values(time_slots)) = cardinality(time_slots)
