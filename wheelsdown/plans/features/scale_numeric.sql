PIVOT (FROM scaled_numbers WHERE split = 'test')
ON feature IN ('flight_month', 'flight_day', 'day_of_week', 'scheduled_departure',
               'scheduled_arrival', 'distance')
USING any_value(scaled) AS scaled
GROUP BY row_id
