from lakeloom.cli import main

raise SystemExit(main())
