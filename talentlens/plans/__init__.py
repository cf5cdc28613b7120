"""Jobs: one function per published result, taking a session and the input folder."""
