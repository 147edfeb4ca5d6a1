SELECT * FROM {{live_flow}}
