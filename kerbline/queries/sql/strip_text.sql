SELECT station, date, regexp_replace(COLUMNS(* EXCLUDE (station, date)), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
FROM (SELECT station, date, tmax, tmin, prcp, snow FROM station_weather)
