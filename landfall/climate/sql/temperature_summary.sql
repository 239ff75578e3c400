SELECT country_name, mean_temp, stddev_temp FROM country_summary
