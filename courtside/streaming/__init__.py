"""Structured Streaming jobs on the live play feed.

Late messages are never dropped, so no job sets a watermark. Each job resumes from its checkpoint, and its result
does not depend on batch boundaries, delivery order or duplicate messages.
"""
