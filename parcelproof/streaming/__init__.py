"""Streaming jobs that update tables as raw files arrive.

A rebill can arrive months after its parcel, so no job uses a watermark or drops late data. Each
job checkpoints inside its table's folder and can be stopped and restarted at any point.
"""
