SELECT * FROM response_curve_bronze
