SELECT customer, farm, n_ponds, n_full, n_partial, n_running, is_running FROM farm_sum
