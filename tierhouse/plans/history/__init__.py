"""Jobs that maintain tables across business dates: reruns, retention, snapshots and incremental loads."""
