"""County weather data from saved API responses and the station feed."""
