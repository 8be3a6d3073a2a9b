"""Analytics over the activity log.

``log`` is any DataFrame with the columns of ``tablepulse.sources.activity.LOG_SCHEMA``; its payload may be a JSON
string or already parsed. Strings are compared exactly, and duplicate rows count as separate activities.
"""
