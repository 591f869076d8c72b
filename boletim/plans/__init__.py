"""Multi-step jobs: replaying loads into the snapshot store, histories and incremental refreshes."""
