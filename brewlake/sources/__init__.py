"""Where data comes from and goes to: paginated listing responses (live or
recorded), input table folders, stored layer tables and keyed tables of the
newest row per key."""
