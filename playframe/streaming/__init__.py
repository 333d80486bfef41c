"""Structured Streaming jobs that update tables incrementally as responses and deliveries arrive.

Responses can arrive days late and corrections can arrive at any time, so no job uses a watermark or drops late
data. Each job stores its checkpoint and tables in one folder and resumes from it on restart.
"""
