$pruned_log
