SELECT area_id, ts, if(is_training, 'train', 'validation') AS split, scaled, scaled * width + low AS restored_eur_mwh
FROM scaled_prices
