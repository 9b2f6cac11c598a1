-- Battery and gas of every reading holding both.
SELECT reading_id, sensor_id, battery, gas_ppm FROM readings WHERE battery IS NOT NULL AND gas_ppm IS NOT NULL
