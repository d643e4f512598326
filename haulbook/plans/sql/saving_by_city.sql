SELECT * FROM {{saving_sums period, city}}
