SELECT * FROM {{typed_inspections}} WHERE user_traffic
