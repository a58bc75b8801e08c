"""Tables that are updated incrementally as files arrive.

The streams use no watermarks, because tiles can arrive weeks late and no row may be dropped. Each
stream stores its checkpoint in its output directory, so a rerun with the same directory resumes
where it stopped.
"""
