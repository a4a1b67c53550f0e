"""Streaming jobs that process crash report and amendment files as they arrive.

Reports can arrive months late and must still be counted, so no job uses a watermark. Each job can be stopped
at any point and restarted with the same folders without losing or duplicating rows.
"""
