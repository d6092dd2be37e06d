SELECT area_id, k::INT AS lag_steps, r AS autocorrelation, band FROM price_correlogram WHERE k <= 500
