SELECT station, date FROM station_weather WHERE date >= '2020-01-01'
