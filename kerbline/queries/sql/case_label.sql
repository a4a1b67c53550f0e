-- uses: labelled_gold
SELECT
    date, borough, zip_code,
    if(holiday_name = 'Non-Holiday', 'Regular Day', 'Holiday') AS holiday_type,
    if(is_weekend, 'Weekend', 'Weekday') AS day_type,
    weather_condition
FROM labelled_gold
