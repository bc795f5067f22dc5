SELECT entry_id, race_id, driver, quali_s, rain_prob, wet_quali_s FROM _entrant_lookups
