-- The default block tariff: bounds in kWh and the price per kWh with tax.
SELECT low, high, rate * 1.15 AS price
FROM (VALUES (0, 100, 2.9790), (100, 400, 3.4864), (400, 650, 3.7983), (650, NULL, 4.0948)) AS blocks(low, high, rate)
