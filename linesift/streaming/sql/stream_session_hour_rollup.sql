SELECT *, up_tx / if(down_tx = 0, 1, down_tx) > 0.924 AS hacked FROM session_hour_rollup
