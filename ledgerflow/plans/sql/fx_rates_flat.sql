SELECT * FROM fx_flat
