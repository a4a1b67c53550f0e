SELECT nullif(COLUMNS(*), '') AS '\0'
FROM (SELECT station, date, name, prcp, prcp_attributes, snow, tmax, tmin, wt01, wt02 FROM weather_raw)
